"""Sessionization of events and merging of existing sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_interval, session_window

from depositlens.functions.dates import time_bucket_index


def merge_sessions(
    intervals_df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    start_col: str,
    end_col: str,
    count_col: str,
) -> DataFrame:
    """Merge each key's intervals that are at most `gap` apart, and sum their counts.

    A single event is a zero-length interval. Spark sessionizes all rows of a key in one task, so
    the intervals are first pre-aggregated into fixed time buckets of width `gap`. This happens
    before the shuffle, and reduces even a hot key to one row per bucket.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    aggregates = (
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(count_col).alias(count_col),
    )
    bucketed_df = intervals_df.groupBy(*keys, time_bucket_index(start_col, gap)).agg(
        *aggregates
    )
    timeout_seconds = (col(end_col) - col(start_col) + lit(gap)).cast("decimal(18,6)")
    session = session_window(start_col, make_interval(secs=timeout_seconds))
    return (
        bucketed_df.groupBy(*keys, session)
        .agg(*aggregates)
        .select(*keys, start_col, end_col, count_col)
    )
