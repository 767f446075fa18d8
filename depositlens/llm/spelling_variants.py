"""Group spelling variants under a canonical form chosen by corpus frequency."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from depositlens.llm.documents import select_texts
from depositlens.llm.part_enum import find_single_edit_pairs
from depositlens.llm.staging import stage
from depositlens.operators.graphs import find_chain_roots
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import explode_variants

MIN_LETTERS = 7

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


def extract_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Return `doc_id` and `word` for each word of at least `min_letters` letters, lowercasing A-Z.

    Null or empty texts yield no words, and long texts are not truncated. Null ids are preserved,
    duplicate rows yield duplicate words, and other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{_LETTER_PATTERN}{{{max(min_letters, 1)},}}"), 0
    )
    words = select_texts(docs).select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", translate("word", ascii_uppercase, ascii_lowercase))


def group_spelling_variants(
    occurrences: DataFrame,
    *,
    min_letters: int = MIN_LETTERS,
    min_count: int = 2,
    ratio: int = 10,
) -> DataFrame:
    """Return `form`, `root`, `n`, `n_near` and `form_n` for each distinct `word`.

    Only words with at least `min_letters` code points and a count `n` of at least `min_count` are
    included. `n_near` is the number of neighbours at Levenshtein distance 1, measured in code
    points. `form` is the most frequent neighbour, with ties broken by code-point order, provided
    its count `form_n` is at least `ratio` times `n`; otherwise both are null. `root` is the word
    reached by following `form` transitively.

    Null words and other columns are ignored, and duplicate rows are all counted. Words may be of
    any length. Empty input produces empty output.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    long_words = occurrences.select("word").where(length("word") >= max(min_letters, 1))
    counts = long_words.groupBy("word").agg(count("*").alias("n"))
    words = stage(counts.where(col("n") >= min_count), "words")
    forms = stage(
        _select_canonical_forms(find_single_edit_pairs(words), ratio), "forms"
    )
    roots = find_chain_roots(forms.select("word", "form").dropna()).select(
        "node", "root"
    )
    joined = skew_safe_join(words, forms, ["word"]).join(
        roots.toDF("word", "root"), "word", "left"
    )
    return joined.select(
        "word",
        "form",
        coalesce("root", "word").alias("root"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        "form_n",
    )


def _select_canonical_forms(pairs: DataFrame, ratio: int) -> DataFrame:
    """Return `n_near`, `form` and `form_n` for each word that has at least one neighbour."""
    names = ("word", "n", "other", "other_n")
    directed_pairs = (
        dict(zip(names, map(col, order))) for order in (names, names[2:] + names[:2])
    )
    meets_ratio = col("other_n") >= ratio * col("n")
    best = F.min(when(meets_ratio, struct(-col("other_n"), "other", "other_n")))
    form_columns = best["other"].alias("form"), best["other_n"].alias("form_n")
    neighbours = pairs.select(explode_variants(*directed_pairs)).groupBy("word")
    return neighbours.agg(count("*").alias("n_near"), *form_columns)
