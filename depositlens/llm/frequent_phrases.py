"""Frequent phrase mining using set-oriented operations on occurrence relations.

Implements SETM (Houtsma and Swami, "Set-Oriented Mining for Association Rules in Relational
Databases", 1995), restricted to adjacent items. For each phrase length:

1. Group and count the occurrences, and assign an ID to each frequent group.
2. Semi-join the occurrences with the frequent groups and attach the group IDs.
3. Merge-join the result with itself on the text segment (`piece`) and the next position to produce
   occurrences that are one word longer.
4. Materialize these, sorted by segment and position, as the input to the next iteration.

A phrase is therefore a pair of IDs: the phrase without its last word and the phrase without its
first word. Nothing is hashed, so counts are exact. Both subphrases of a frequent phrase are also
frequent, so pruning loses no results.

Joined occurrences overlap: each ends with the ID that the next starts with. Each stored row holds a
whole chain of them, so each ID is stored once and file splits cannot separate adjacent occurrences.
Longer phrases cannot extend beyond a chain, so each chain is a segment in the next iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    element_at,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    size,
    struct,
)

from depositlens.llm.block_lookup import map_with_lookup
from depositlens.llm.staging import stage
from depositlens.llm.workers import (
    Columns,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    map_batches,
    map_partitions,
)
from depositlens.operators.joins import skew_safe_join
from depositlens.sources.schemas import Schema, to_ddl

UNKNOWN_LANGUAGE = "und"
MAX_BROADCAST_BYTES = 64 << 20

# Lowercase A-Z, map tabs to spaces, and map segment delimiters to commas.
_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + b"\t.;:!?\n\v\f\r",
    ascii_lowercase.encode() + b" ,,,,,,,,,",
)
# Estimated size of a broadcast row, excluding its string data.
_ROW_BYTES = 96
_BATCHES_PER_COUNT = 8

_WORD_SCHEMA: Schema = {"lang": "string", "word": "string"}
_PAIR_SCHEMA: Schema = {"head": "long", "tail": "long"}
_CHAIN_SCHEMA = "ids array<long>"


class FrequentPhrases(NamedTuple):
    """Word `totals` (`lang`, `n`) and frequent phrases `by_length`, starting with single words.

    Each phrase has an `id` (unique within its length), `lang`, `words` and `count`. `prefixes` and
    `suffixes` hold the counts of the subphrases before and after each split point. Multi-word
    phrases also have `head` and `tail`, the IDs of their two subphrases that are one word shorter.
    """

    totals: DataFrame
    by_length: list[DataFrame]


class _Relation(NamedTuple):
    """Stored `rows`, plus `unfold` to explode a batch into sorted positions and their `keys`."""

    rows: DataFrame
    keys: Schema
    unfold: Callable[[pa.RecordBatch], Columns]


def mine_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> FrequentPhrases:
    """Find phrases of up to `max_words` words that occur at least `min_count` times in a `lang`.

    Frequent groups are broadcast if they fit in `max_broadcast_bytes`. Otherwise, each block of
    the relation receives only the groups that occur in it. Both strategies give the same result.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    relation = _Relation(
        docs.select(lang, "text").dropna(), _WORD_SCHEMA, _explode_texts
    )
    counts = map_partitions(
        relation.rows, _count_words, to_ddl({**_WORD_SCHEMA, "count": "long"})
    )
    counts = stage(
        counts.groupBy(*_WORD_SCHEMA).agg(F.sum("count").alias("count")), "word-counts"
    )
    groups = _filter_frequent(counts, min_count)
    empty_array = array().cast("array<long>")
    by_length = [
        groups.select("id", "lang", array("word").alias("words"), "count").withColumns(
            {"prefixes": empty_array, "suffixes": empty_array}
        )
    ]
    while len(by_length) < max_words:
        chains = stage(
            _extend_chains(relation, groups, max_broadcast_bytes), "occurrences"
        )
        relation = _Relation(chains, _PAIR_SCHEMA, _explode_chains)
        groups = _filter_frequent(_count_pairs(chains), min_count)
        by_length.append(stage(_resolve_phrases(groups, by_length[-1]), "phrases"))
    return FrequentPhrases(
        counts.groupBy("lang").agg(F.sum("count").alias("n")), by_length
    )


def merge_adjacent(
    segments: np.ndarray, positions: np.ndarray, ids: np.ndarray
) -> Columns:
    """Self-join rows on consecutive positions, given input sorted by segment and position.

    Each (segment, position) is unique, so the merge join's right cursor is always one row ahead.
    """
    is_tail = (segments == np.roll(segments, 1)) & (
        positions == np.roll(positions, 1) + 1
    )
    is_head = np.roll(is_tail, -1)
    is_chained = is_head | is_tail
    starts_chain = is_head & ~is_tail
    return {
        "ids": to_list_array(
            ids[is_chained],
            lengths_to_offsets(is_chained)[np.append(starts_chain, True)],
        )
    }


def _explode_texts(batch: pa.RecordBatch) -> Columns:
    data, offsets = from_binary_array(batch["text"])
    segments = pc.split_pattern(
        to_binary_array(data.tobytes().translate(_NORMALIZATION_TABLE), offsets), b","
    )
    tokens = pc.split_pattern(segments.flatten(), b" ")
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    position_cols = _positions_from_bounds(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    )
    return position_cols | {
        "lang": batch["lang"].take(
            segments.value_parent_indices().take(position_cols["piece"])
        ),
        "word": tokens.flatten().filter(is_word).view(pa.string()),
    }


def _explode_chains(batch: pa.RecordBatch) -> Columns:
    ids, offsets = from_list_array(batch["ids"])
    pairs = {
        "head": np.delete(ids, offsets[1:] - 1),
        "tail": np.delete(ids, offsets[:-1]),
    }
    return _positions_from_bounds(offsets - np.arange(len(offsets))) | pairs


def _positions_from_bounds(offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Return each occurrence's batch-local segment index (`piece`) and `position` within it."""
    segments = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return {"piece": segments, "position": np.arange(len(segments)) - offsets[segments]}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def aggregate_counts(words: pa.Table, *aggregation: object) -> pa.Table:
        totals = words.group_by(list(_WORD_SCHEMA), use_threads=False).aggregate(
            [aggregation]
        )
        return totals.rename_columns([*_WORD_SCHEMA, "count"])

    batch_counts = (
        aggregate_counts(pa.table(_explode_texts(batch)), [], "count_all")
        for batch in batches
    )
    while partial_counts := list(islice(batch_counts, _BATCHES_PER_COUNT)):
        for counts in aggregate_counts(
            pa.concat_tables(partial_counts), "count", "sum"
        ).to_batches():
            yield dict(zip(counts.column_names, counts.columns))


def _count_pairs(chains: DataFrame) -> DataFrame:
    position = col("position")
    pairs = chains.withColumn("position", explode(sequence(lit(0), size("ids") - 2)))
    pair_cols = get("ids", position).alias("head"), get("ids", position + 1).alias(
        "tail"
    )
    return pairs.groupBy(*pair_cols).count()


def _filter_frequent(counts: DataFrame, min_count: int) -> DataFrame:
    frequent = counts.where(col("count") >= min_count)
    return stage(
        frequent.withColumn("id", monotonically_increasing_id()), "frequent-groups"
    )


def _extend_chains(
    relation: _Relation, groups: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Semi-join occurrences with the frequent groups, then merge-join them into chains of `ids`."""
    string_sizes = (
        octet_length(name) for name, dtype in relation.keys.items() if dtype == "string"
    )
    (estimated_bytes,) = groups.agg(
        F.sum(sum(string_sizes, lit(_ROW_BYTES).cast("long")))
    ).first()
    join_keys = list(relation.keys)
    explode_batch = relation.unfold
    groups = groups.select(*join_keys, "id")

    def join_and_merge(batch: pa.RecordBatch, frequent: pa.Table) -> Columns:
        matched = pa.table(explode_batch(batch)).join(
            frequent, join_keys, join_type="inner", use_threads=False
        )
        segments, positions, ids = (
            matched[name].to_numpy() for name in ("piece", "position", "id")
        )
        order = np.argsort(segments << 32 | positions, kind="stable")
        return merge_adjacent(segments[order], positions[order], ids[order])

    if (estimated_bytes or 0) > max_broadcast_bytes:
        return map_with_lookup(
            relation.rows,
            groups,
            join_keys,
            explode_batch,
            join_and_merge,
            _CHAIN_SCHEMA,
        )
    broadcast_groups = groups.sparkSession.sparkContext.broadcast(groups.toArrow())
    return map_batches(
        relation.rows,
        lambda batch: join_and_merge(batch, broadcast_groups.value),
        _CHAIN_SCHEMA,
    )


def _resolve_phrases(groups: DataFrame, shorter_phrases: DataFrame) -> DataFrame:
    """Resolve (`head`, `tail`) ID pairs to their language, words, and prefix and suffix counts."""
    for join_key in ("head", "tail"):
        subphrases = shorter_phrases.select(
            col("id").alias(join_key), struct("*").alias(f"of_{join_key}")
        )
        groups = skew_safe_join(groups, subphrases, [join_key], "inner")
    head, tail = col("of_head"), col("of_tail")
    return groups.select(
        "id",
        head["lang"].alias("lang"),
        array_append(head["words"], element_at(tail["words"], -1)).alias("words"),
        "count",
        array_append(head["prefixes"], head["count"]).alias("prefixes"),
        array_prepend(tail["suffixes"], tail["count"]).alias("suffixes"),
        "head",
        "tail",
    )
