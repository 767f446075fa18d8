"""Collocation mining: rank frequent phrases by how strongly their parts co-occur."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    col,
    desc,
    explode,
    get,
    isnull,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from depositlens.llm.frequent_phrases import MAX_BROADCAST_BYTES, mine_frequent_phrases
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append

# Score of a phrase whose parts only ever occur together (a Dice coefficient of 1).
MAX_SCORE = 1_000_000

_MERGE_FAN_IN = 64


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 30,
    max_words: int = 4,
    absorbing_percent: int = 80,
    top: int = 2000,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the `top` phrases per `lang`, with `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Each `text` is ASCII-lowercased, split into segments on line breaks and `.,;:!?`, and then
    tokenized on spaces and tabs. `n` is the language's total word count. Candidates are n-grams of
    2 to `max_words` words whose count `a` is at least `min_count`. Occurrences may overlap but
    cannot cross segments.

    Each split point divides a phrase into a prefix and a suffix with counts `l` and `r`, and is
    scored by their Dice coefficient in millionths, rounded down. A phrase takes its lowest-scoring
    split, or the first one on a tie. A candidate is dropped as subsumed if a longer candidate
    containing it has at least `absorbing_percent` percent of its count. Ranking ties are broken by
    `a` descending, then by phrase in UTF-8 byte order.

    A null language is treated as `und`, and null or empty text has no words. There is no length
    limit on texts or segments. Duplicate rows are all counted, other columns are ignored, and
    empty input yields empty output.
    """
    if min_count < 1 or max_words < 2 or top < 1:
        raise ValueError(
            "min_count and top must be at least 1, and max_words at least 2"
        )
    totals, phrases_by_length = mine_frequent_phrases(
        docs, min_count, max_words, max_broadcast_bytes
    )
    unsubsumed = [
        _drop_subsumed_phrases(*pair, absorbing_percent)
        for pair in pairwise(phrases_by_length[1:])
    ]
    scored = append(*unsubsumed, phrases_by_length[-1]).select(
        "lang",
        array_join("words", " ").alias("phrase"),
        col("count").alias("a"),
        min_split_score(col("count"), col("prefixes"), col("suffixes")).alias("cut"),
    )
    ranked = _top_n_per_language(scored.select("lang", "phrase", "a", "cut.*"), top)
    return skew_safe_join(ranked, totals, ["lang"]).select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def min_split_score(count: Column, prefixes: Column, suffixes: Column) -> Column:
    """Return the lowest-scoring split's `score`, index `k`, `l` and `r`, exact for 64-bit counts."""

    def score_split(left_count: Column, k: Column) -> Column:
        right_count = get(suffixes, k)
        numerator = count.cast("decimal(20)") * 2 * MAX_SCORE
        denominator = left_count.cast("decimal(20)") + right_count
        score = call_function("div", numerator, denominator)
        return struct(
            score.alias("score"),
            k.alias("k"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    return array_min(transform(prefixes, score_split))


def _drop_subsumed_phrases(
    phrases: DataFrame, longer_phrases: DataFrame, percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least `percent` percent of their count.

    Extending a phrase never increases its count, so only one-word extensions need to be checked.
    """
    subphrases = longer_phrases.select(
        explode(array("head", "tail")).alias("id"), "count"
    )
    max_extension_counts = subphrases.groupBy("id").agg(F.max("count").alias("around"))
    is_subsumed = col("around").cast("decimal(20)") * 100 >= (
        col("count").cast("decimal(20)") * percent
    )
    return phrases.join(max_extension_counts, "id", "left").where(
        isnull("around") | ~is_subsumed
    )


def _top_n_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Rank phrases within each language and keep the first `top`.

    The data may be skewed towards one language, so rows are ranked within salted buckets and the
    top rows of each bucket are merged in successive rounds.
    """
    num_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        salted_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), num_buckets)
        )
        rank = row_number().over(
            salted_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank).where(col("rank") <= top)
        if num_buckets == 1:
            return scored
        num_buckets = -(-num_buckets // _MERGE_FAN_IN)
