"""Helpers for keying documents by hash, joining their text back, and finding first occurrences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from depositlens.llm.staging import split_by_bloom_filter, sparse_lookup, stage

_NULL_ID_SENTINEL = (1 << 63) - 1


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def document_key() -> Column:
    """Hash `doc_id` and `text` into a join key that works even for null or duplicate ids."""
    return xxhash64(col("doc_id").cast("long"), coalesce("text", lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the `select_texts` columns plus the `document` key."""
    return select_texts(docs).withColumn("document", document_key())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `document` key and the full `row`, nested in a struct to avoid name collisions."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))


def join_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `doc_id` and `text` onto `keys_df`, which must be unique on the `document` key."""
    keys_df = stage(keys_df, "wanted-documents")
    candidates, _ = split_by_bloom_filter(select_keyed_texts(docs), keys_df, "document")
    return candidates.dropDuplicates(["document"]).join(keys_df, "document")


def find_shared_values(
    occurrences: DataFrame, column: str, *aggregates: Column
) -> DataFrame:
    """Return values found under multiple `doc_id`s, with the `earliest` id and any `aggregates`."""
    id_range = F.min(_doc_id_nulls_last()).alias("earliest"), F.max(
        _doc_id_nulls_last()
    ).alias("latest")
    shared = (
        occurrences.groupBy(column)
        .agg(*id_range, *aggregates)
        .where("earliest < latest")
    )
    return stage(shared.drop("latest"), f"shared-{column}")


def flag_repeats(occurrences: DataFrame, column: str) -> DataFrame:
    """Add `is_repeat`, true if the value also occurs under a lower `doc_id`. Null ids sort last."""
    joined = sparse_lookup(occurrences, find_shared_values(occurrences, column), column)
    is_repeat = coalesce(_doc_id_nulls_last() > col("earliest"), lit(False))
    return joined.withColumn("is_repeat", is_repeat).drop("earliest")


def _doc_id_nulls_last() -> Column:
    return coalesce("doc_id", lit(_NULL_ID_SENTINEL))
