"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the session, the previous stage's output and the data directory. Its result is
checkpointed as Parquet under `spark.checkpoint.dir` and read back, so losing an executor only
recomputes part of one stage. All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from depositlens.llm.decontamination import drop_contaminated
from depositlens.llm.jobs import (
    read_corpus_table,
    compute_round_trip_digests,
    train_toxicity_model,
)
from depositlens.llm.near_duplicates import drop_near_duplicates
from depositlens.llm.repeated_passages import remove_repeated_passages
from depositlens.llm.staging import stage
from depositlens.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled data in `sf_dir`.

    Null and empty texts are kept. Texts are never truncated, other columns pass through regardless
    of name, and empty input produces empty output.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest `doc_id` in each cluster.

    Null and blank texts never match other documents. Rows with the same id and text count as one.
    Texts are never truncated, other columns pass through regardless of name, and empty input
    produces empty output.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ words that occur in an earlier document, and recompute `n_chars`.

    A document is dropped only if all its text is removed; already null or empty texts are kept.
    Texts are never truncated, other columns pass through regardless of name, and empty input
    produces empty output.
    """
    passthrough = struct("*").withField("text", lit("")).alias("others")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", passthrough))
    is_unchanged = size("removed") == 0
    row = col("others").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("text"))
        row = row.withField("n_chars", n_chars)
    return (
        deduped_df.where(is_unchanged | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are at least 5% benchmark text. Documents with no words are kept.

    Texts are never truncated, other columns pass through regardless of name, and empty input
    produces empty output.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and round-trip verification digests.

    Null texts produce no tokens, and texts are never truncated. Other columns are ignored, and
    empty input produces empty output.
    """
    return compute_round_trip_digests(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("minhash_near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeats),
    ("benchmark_decontamination", reject_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
