"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Arbitrarily late data is accepted, so there are no watermarks. State that would grow with the ledger
is kept in stored tables, partitioned by month, rather than in the state store. Every write is
tagged with its batch ID, which gives exactly-once results across restarts.
"""
