"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators take and return DataFrames. Documents have an integer `doc_id` and a `text` column.
`jobs` applies each operator to the tables in a data directory. The rest of the library does not
depend on this package.
"""
