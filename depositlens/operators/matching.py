"""Substring matching of names against a text column without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    min_by,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from depositlens.functions.text import like_name
from depositlens.operators.joins import skew_safe_join

MAX_INLINE_NAMES = 100
_FRAGMENT_LENGTHS = (4, 1)


def with_matching_names(
    df: DataFrame,
    text_col: str,
    names_df: DataFrame,
    max_inline: int = MAX_INLINE_NAMES,
) -> DataFrame:
    """Add `matching_names`: the distinct names in `text_col`, longest first, then alphabetically.

    `names_df` has a single column, whose values are matched with `like_name`. Up to `max_inline`
    names are inlined as literal patterns and evaluated during the scan. Larger lists are matched
    with an equi-join on n-grams, which gives the same result.
    """
    names_df = names_df.toDF("name").dropna().distinct()
    inline_names = [row.name for row in names_df.limit(max_inline + 1).collect()]
    if len(inline_names) <= max_inline:
        return df.withColumn(
            "matching_names", _match_names_inline(text_col, inline_names)
        )
    matches_df = _match_names_by_join(
        df.select(col(text_col).alias("text")).dropna().distinct(), names_df
    )
    joined_df = skew_safe_join(
        df, matches_df.withColumnRenamed("text", text_col), [text_col]
    )
    return joined_df.withColumn("matching_names", coalesce("matching_names", array()))


def _match_names_inline(text_col: str, names: Sequence[str]) -> Column:
    sorted_names = sorted(names, key=lambda name: (-len(name), name))
    matches = array(
        *(when(like_name(text_col, lit(name)), name) for name in sorted_names)
    )
    return array_compact(matches.cast("array<string>"))


def _explode_ngrams(text_col: str, char_pattern: str) -> Column:
    """Explode the distinct n-grams of length 4, 1 or 0 whose characters match `char_pattern`."""
    ngrams = (
        regexp_extract_all(text_col, lit(f"(?s)(?=({char_pattern}{{{length}}}))."))
        for length in _FRAGMENT_LENGTHS
    )
    return explode(array_distinct(concat(*ngrams, array(lit("")))))


def _match_names_by_join(texts_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return `matching_names` for each `text` with at least one match.

    A text can match a name only if it contains all of the name's literal n-grams. Each name uses
    the least frequent of its longest n-grams as a blocking key, and is compared only with the
    texts that contain that n-gram.
    """
    name_ngrams_df = names_df.withColumn("fragment", _explode_ngrams("name", "[^%_]"))
    ngram_counts_df = name_ngrams_df.groupBy("fragment").count()
    ngram_priority = struct(-F.length("fragment"), "count", "fragment")
    name_index_df = (
        skew_safe_join(name_ngrams_df, ngram_counts_df, ["fragment"])
        .groupBy("name")
        .agg(min_by("fragment", ngram_priority).alias("fragment"))
    )
    candidates_df = texts_df.withColumn("fragment", _explode_ngrams("text", ".")).join(
        name_index_df, "fragment"
    )
    sorted_matches = sort_array(collect_list(struct(-F.length("name"), "name")))
    return (
        candidates_df.where(like_name("text", "name"))
        .groupBy("text")
        .agg(sorted_matches["name"].alias("matching_names"))
    )
