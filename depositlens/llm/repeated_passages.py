"""Deduplicate passages across documents, keeping the first occurrence of each.

Paragraph-level MinHash LSH finds exact and near-duplicate paragraphs. It misses passages that are
embedded in another paragraph or have different line breaks, so a second pass finds exact n-gram
matches of the same minimum length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from depositlens.llm.documents import select_keyed_rows
from depositlens.llm.repeated_paragraphs import find_repeated_paragraphs
from depositlens.llm.repeated_runs import find_repeated_ngrams
from depositlens.llm.staging import (
    broadcast_if_small,
    split_by_bloom_filter,
    working_tables,
)
from depositlens.llm.word_ranges import merge_ranges
from depositlens.llm.workers import Columns, map_column
from depositlens.operators.joins import skew_safe_join

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_RESULT_SCHEMA = "text string, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Remove duplicate passages from `text` and list their original character spans in `removed`.

    Each line is a paragraph. Lines match if they are connected, directly or transitively, by pairs
    with a Jaccard similarity of at least `threshold`. LSH misses about `miss_rate` of the pairs
    exactly at the threshold. Consecutive lines are removed if they total at least `min_words` words
    and match consecutive lines of a single document with a lower id. Any sequence of `min_words`
    words that also occurs in a document with a lower id, compared by 64-bit hash, is removed too.
    Words are split on ASCII whitespace, and A-Z are lowercased for comparison. Shorter duplicates
    and duplicates within one document are kept.

    Every row is returned, with null or blank texts unchanged. Rows with equal ids are never
    deduplicated against each other, and null ids sort last. Other columns are preserved, except
    that an existing `removed` column is replaced. Texts may be of any length, and empty input
    produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    with working_tables(docs.sparkSession) as stage_result:
        paragraphs = find_repeated_paragraphs(
            docs, min_words, shingle_words, threshold, miss_rate
        )
        # Duplicate rows share a document key, so deduplicate their ranges before collecting them.
        ranges = paragraphs.unionByName(
            find_repeated_ngrams(docs, min_words)
        ).distinct()
        removals = stage_result(merge_ranges(ranges), "cuts")

    # Most rows have nothing to remove, so let them bypass the Python UDF and the shuffle.
    candidates, unchanged = split_by_bloom_filter(
        select_keyed_rows(docs.drop("removed")), removals, "document"
    )
    remove_udf = map_column(docs.sparkSession, _remove_word_ranges, _RESULT_SCHEMA)
    deduplicated = (
        skew_safe_join(candidates, broadcast_if_small(removals, "ranges"), ["document"])
        .withColumn("cut", remove_udf("row.text", "ranges"))
        .select(
            col("row").withField("text", col("cut.text")).alias("row"), "cut.removed"
        )
    )
    return deduplicated.union(unchanged.select("row", array())).select(
        "row.*", "removed"
    )


def _remove_word_ranges(texts: pa.Array, word_ranges: pa.Array) -> Columns:
    cleaned_texts, removed_spans = [], []
    for text, ranges in zip(texts.to_pylist(), word_ranges.to_pylist()):
        spans = list(_to_char_spans(text, ranges)) if ranges else []
        bounds = [0, *(offset for span in spans for offset in span), None]
        cleaned_texts.append(
            text and "".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
        removed_spans.append(spans)
    return {"text": cleaned_texts, "removed": removed_spans}


def _to_char_spans(text: str, word_ranges: Iterable[dict]) -> Iterator[tuple[int, int]]:
    """Convert word ranges to character spans that include adjacent whitespace.

    The separator with more newlines is kept. At the start or end of the text, neither is kept.
    """
    words = [word.span() for word in _WORD_PATTERN.finditer(text)]
    for start_word, end_word in (
        (word_range["start"], word_range["end"]) for word_range in word_ranges
    ):
        start = words[start_word][0]
        end = words[end_word - 1][1]
        prev_end = words[start_word - 1][1] if start_word else 0
        next_start = words[end_word][0] if end_word < len(words) else len(text)
        if start_word == 0 or end_word == len(words):
            yield prev_end, next_start
        elif text.count("\n", prev_end, start) < text.count("\n", end, next_start):
            yield prev_end, end
        else:
            yield start, next_start
