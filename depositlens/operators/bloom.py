"""Bloom filter for dropping most unmatched rows before a join, without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    collect_list,
    expr,
    get,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from depositlens.sources.scratch import materialize

# The filter allocates one 64-bit word per two keys, capped at this many words (8 MB).
MAX_BLOOM_WORDS = 1 << 20


def build_bloom_predicate(
    df: DataFrame, keys: Sequence[str], max_words: int = MAX_BLOOM_WORDS
) -> Column:
    """Build a predicate that tests whether a row's `keys` might be in the materialized `df`.

    It probes a size-bounded Bloom filter that is sent to every task. There are no false negatives.
    The false positive rate is below 1% for up to two million keys and rises beyond that. Key types
    must match on both sides.
    """
    num_words = min(df.count() // 2 + 1, max_words)
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 12), num_words).cast("int").alias("word")
    bit_positions = (
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", expr("1L"), pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).alias("mask")
    zero_words = df.sparkSession.range(0, num_words, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    words = (
        df.select(word_index, mask)
        .union(zero_words)
        .groupBy("word")
        .agg(bit_or("mask").alias("on"))
    )
    word_array = sort_array(collect_list(struct("word", "on")))["on"].alias("words")
    bloom = materialize(words.agg(word_array), "filter").scalar()
    return bitwise_not(get(bloom, word_index)).bitwiseAND(mask) == 0
