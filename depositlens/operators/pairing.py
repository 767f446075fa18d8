"""One-to-one matching within a time band, without enumerating candidate pairs.

Requests are processed in time order, and each is matched to the earliest available offer. Assigning
each offer to the earliest pending request gives the same pairs, since both approaches produce the
unique stable matching. The latter needs only a queue and one pass over a key's sorted rows.

Large keys are split into time slices, which are matched in parallel. An unmatched request moves to
the next slice if its band extends that far, and may displace later requests there, which then move
in turn (deferred acceptance: Gale and Shapley, 1962). A task therefore never holds much more than
two slices. The number of iterations is bounded by the number of slices per key, and each iteration
after the first processes only the slices that can still change.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    row_number,
    when,
)

from depositlens.functions.dates import epoch_micros, to_micros
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.operators.windows import SlicedWindow
from depositlens.sources.scratch import materialize
from depositlens.sources.shipping import ship_package

MIN_SLICE_ROWS = 2_000_000

# Requests sort before offers with the same timestamp, so that they can match those offers.
_SORT_COLUMNS = ("_at", "is_offer", "party")


def match_in_band(
    entries: DataFrame,
    keys: Sequence[str],
    band: timedelta,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Return each request's `keys`, `party` and `time` with its offer's `to_party` and `to_time`.

    Entries have `keys`, `party`, `time` and `is_offer` (false for a request); rows with a null in
    any of these are dropped. An offer can match a request with the same keys and a different party
    if it occurs between zero and `band` later, inclusive. Timestamp ties are broken by ascending
    party. Each offer is matched at most once, and unmatched requests get nulls. `min_slice_rows`
    affects only performance.
    """
    if band < timedelta(0):
        raise ValueError("the band cannot be negative")
    entries = entries.select(*keys, "party", "time", "is_offer").dropna()
    entries = materialize(entries.withColumn("_at", epoch_micros("time")), "entries")
    window = SlicedWindow(entries, keys, _SORT_COLUMNS, min_slice_rows)
    pending_df = window.with_slice(entries)
    finalized_dfs = []
    slice_keys = [*keys, "_slice"]
    is_unmatched = ~col("is_offer") & isnull("to_party")
    reaches_next_slice = coalesce(
        col("_at") + to_micros(band) >= col("_cut._at"), lit(False)
    )
    while True:
        matched_df = materialize(
            _match_within(pending_df, slice_keys, to_micros(band)), "matches"
        )
        reassigned_df = (
            skew_safe_join(matched_df, broadcast(window.cuts()), slice_keys)
            .withColumn("_moves", is_unmatched & reaches_next_slice)
            .withColumn("_slice", col("_slice") + col("_moves").cast("int"))
        )
        first_changed_df = (
            reassigned_df.where("_moves")
            .groupBy(*keys)
            .agg(F.min("_slice").alias("_first_entered"))
        )
        first_changed_df = materialize(first_changed_df, "entered-slices")
        if first_changed_df.isEmpty():
            requests_df = append(*finalized_dfs, matched_df).where(~col("is_offer"))
            return requests_df.select(*keys, "party", "time", "to_party", "to_time")
        may_change = coalesce(col("_slice") >= col("_first_entered"), lit(False))
        needs_rematch = may_change & (col("_moves") | ~is_unmatched)
        reassigned_df = skew_safe_join(reassigned_df, broadcast(first_changed_df), keys)
        finalized_dfs.append(
            reassigned_df.where(~needs_rematch).select(*matched_df.columns)
        )
        pending_df = reassigned_df.where(needs_rematch).select(*pending_df.columns)


def assign_offers(
    entries: Iterable[tuple[bool, int, bool, object]], band: int
) -> list[int | None]:
    """Return the index of the offer matched to each entry, or None if there is none.

    Each entry is a `(starts_group, timestamp, is_offer, party)` tuple. Requests skipped by an offer
    from the same party move to a separate queue, so that none is scanned and skipped twice.
    """
    offer_indices: list[int | None] = []
    skipped: deque[tuple[int, int, object]] = deque()
    pending: deque[tuple[int, int, object]] = deque()
    for index, (starts_group, timestamp, is_offer, party) in enumerate(entries):
        offer_indices.append(None)
        for queue in (skipped, pending):
            while queue and (starts_group or queue[0][1] + band < timestamp):
                queue.popleft()
        if not is_offer:
            pending.append((index, timestamp, party))
        elif skipped and skipped[0][2] != party:
            offer_indices[skipped.popleft()[0]] = index
        else:
            while pending and pending[0][2] == party:
                skipped.append(pending.popleft())
            if pending:
                offer_indices[pending.popleft()[0]] = index
    return offer_indices


def _match_within(entries: DataFrame, keys: Sequence[str], band: int) -> DataFrame:
    """Add `to_party` and `to_time` by matching each key group independently."""
    ship_package(entries.sparkSession)
    starts_group = (
        row_number().over(Window.partitionBy(*keys).orderBy(*_SORT_COLUMNS)) == 1
    )
    sorted_df = entries.withColumn("_starts", starts_group).sortWithinPartitions(
        *keys, *_SORT_COLUMNS
    )
    typed_nulls = {
        f"to_{name}": when(lit(False), col(name)) for name in ("party", "time")
    }
    schema = entries.withColumns(typed_nulls).schema
    return sorted_df.mapInArrow(partial(_match_batches, band=band), schema)


def _match_batches(
    batches: Iterable[pa.RecordBatch], band: int
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_group(batches):
        entries = zip(
            *(table[name].to_numpy().tolist() for name in ("_starts", *_SORT_COLUMNS))
        )
        offer_indices = pa.array(assign_offers(entries, band), pa.int64())
        for name in ("party", "time"):
            table = table.append_column(f"to_{name}", table[name].take(offer_indices))
        yield from table.drop_columns("_starts").combine_chunks().to_batches()


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables that are split only at group boundaries."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        group_start = batch["_starts"].index(True).as_py()
        if buffer and group_start >= 0:
            yield pa.Table.from_batches([*buffer, batch.slice(0, group_start)])
            buffer, batch = [], batch.slice(group_start)
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
