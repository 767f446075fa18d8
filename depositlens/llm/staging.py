"""Stage the corpus operators' intermediate tables in the shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode_outer

from depositlens.operators import bloom
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.sources.scratch import materialize, temporary_folders

# Rows hold only a few numeric columns, so a broadcast of this size takes tens of megabytes.
MAX_BROADCAST_ROWS = 250_000

_MAX_FILTER_WORDS = bloom.MAX_BLOOM_WORDS

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of previous config values, one per write in progress, oldest first.
_original_settings: WeakKeyDictionary = WeakKeyDictionary()
_settings_lock = Lock()


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to storage and read them back, letting Spark delete upstream shuffle files.

    Otherwise a long job's shuffle files stay on the executors' disks until garbage collection, even
    though they are never read again.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, purpose)


@contextmanager
def working_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables staged inside the block on exit, so they do not accumulate across steps.

    Yields a variant of `stage` for the block's result, which is not deleted.
    """
    with temporary_folders(spark) as run_in_outer_scope:
        yield partial(run_in_outer_scope, stage)


def broadcast_if_small(staged: DataFrame, array_column: str | None = None) -> DataFrame:
    """Add a broadcast hint to a staged table of fixed-width rows if its row count is small enough.

    This avoids shuffling the other side of the join, which often holds full texts. A larger table
    is returned unchanged and uses a shuffle join, with the same result. If `array_column` is given,
    each of its elements counts as a row.
    """
    rows_to_count = (
        staged.select(explode_outer(array_column)) if array_column else staged
    )
    return broadcast(staged) if rows_to_count.count() <= MAX_BROADCAST_ROWS else staged


def split_by_bloom_filter(
    rows: DataFrame, staged: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `key` may be in `staged` and those whose key definitely is not.

    The rows are not shuffled; a Bloom filter of bounded size is sent to every task. Its false
    positive rate is below 1% for up to two million keys and increases beyond that.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        might_match = bloom.build_bloom_predicate(staged, [key], _MAX_FILTER_WORDS)
    return rows.where(might_match), rows.where(~might_match)


def sparse_lookup(
    rows: DataFrame, staged: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a left or inner `skew_safe_join` against a staged, fixed-width table that few rows match.

    If the table is too large to broadcast, only the rows that pass a Bloom filter are shuffled.
    """
    if staged.count() <= MAX_BROADCAST_ROWS:
        return skew_safe_join(rows, broadcast(staged), [key], how)
    candidates, unmatched = split_by_bloom_filter(rows, staged, key)
    joined = skew_safe_join(candidates, staged, [key], how)
    return joined if how == "inner" else append(joined, unmatched)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The setting is session-wide, so the last write to end restores it."""
    with _settings_lock:
        previous_values = _original_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_values.pop())
