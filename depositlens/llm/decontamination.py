"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from depositlens.llm.documents import select_keyed_rows, select_keyed_texts
from depositlens.llm.positional_index import PositionalIndex, tokenize_words
from depositlens.llm.staging import broadcast_if_small, stage, working_tables
from depositlens.llm.word_ranges import merge_ranges, total_length
from depositlens.operators.joins import skew_safe_join


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and `contaminated` per document.

    Each benchmark item (`item_id`, `text`) is split into n-grams of `window` words; a shorter item
    forms a single n-gram. `n_hit` counts the document words covered by a match of any n-gram,
    where a match may include up to `slop` intervening words. A document is contaminated if `n_hit`
    is nonzero and at least `percent` percent of its word count.

    Null and empty texts have no words in either input. Items with a null id count towards `n_hit`
    but are omitted from `item_ids`, which is deduplicated. Each document row produces one output
    row, even if its id is null or duplicated. There is no limit on text length. Other columns are
    ignored, and either input may be empty.
    """
    stats = _compute_contamination_stats(docs, benchmark, window, percent, slop)
    return skew_safe_join(
        select_keyed_texts(docs).drop("text"), stats, ["document"]
    ).select(
        "doc_id",
        coalesce("n_words", lit(0)).alias("n_words"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Drop the documents flagged by `measure_contamination`, preserving all input columns."""
    with working_tables(docs.sparkSession) as stage_result:
        contaminated = _compute_contamination_stats(
            docs, benchmark, window, percent, slop
        ).where("contaminated")
        contaminated_keys = broadcast_if_small(
            stage_result(contaminated.select("document"), "contaminated")
        )
    return (
        select_keyed_rows(docs)
        .join(contaminated_keys, "document", "left_anti")
        .select("row.*")
    )


def _compute_contamination_stats(
    docs: DataFrame, benchmark: DataFrame, window: int, percent: int, slop: int
) -> DataFrame:
    """Compute stats for each `document` that has words. Match stats are null if nothing matches."""
    index = PositionalIndex.build(docs, term_groups=1)
    ngrams = _extract_ngrams(benchmark, window)
    matches = index.search(ngrams, slop=slop).withColumn("key", xxhash64("phrase"))
    matches = stage(matches.select("document", "key", "start", "end"), "matches")

    hit_counts = merge_ranges(matches).select(
        "document", total_length("ranges").alias("n_hit")
    )
    ngram_items = ngrams.select(xxhash64("phrase").alias("key"), "item_id").distinct()
    items = skew_safe_join(
        matches.select("document", "key").distinct(), ngram_items, ["key"], "inner"
    )
    items = items.groupBy("document").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    stats = index.lengths.join(hit_counts.join(items, "document"), "document", "left")
    return stats.withColumn(
        "contaminated", 100 * col("n_hit") >= percent * col("n_words")
    )


def _extract_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one (`item_id`, `phrase`) row per benchmark n-gram."""
    if window < 1:
        raise ValueError("window must be at least 1")
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        benchmark.select("item_id", tokenize_words("text").alias("words"))
        .withColumn("start", explode(starts))
        .select("item_id", F.slice("words", col("start"), window).alias("phrase"))
    )
