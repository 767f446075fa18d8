"""Tests that spelling variant groups match an all-pairs comparison of the words."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from depositlens.llm import part_enum
from depositlens.llm.jobs import spelling_variants
from depositlens.llm.part_enum import (
    find_single_edit_pairs,
    compute_part_digests,
    signatures,
)
from depositlens.llm.spelling_variants import group_spelling_variants
from tests.llm.corpora import assert_matches_sql, write_corpus
from tests.support.comparing import to_multiset, collect_rows


def is_one_edit_apart(left, right):
    """Return whether the words differ by exactly one code point insertion, deletion or substitution."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def reference_variant_groups(counts):
    """Compute the expected rows from word counts by comparing all pairs of words."""
    words = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    neighbors = {
        word: [other for other in words if is_one_edit_apart(word, other)]
        for word in words
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-words[w], w), default=None)
        for word in words
    }
    parents = {
        word: parent
        for word, parent in top_neighbors.items()
        if words.get(parent, 0) >= 10 * words[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            words.get(parents.get(word)),
        )
        for word, n in words.items()
    ]


@given(st.text("abé😀", max_size=9), st.text("abé😀", max_size=9), st.integers(3, 6))
def test_vectors_within_max_distance_share_a_signature(left, right, num_parts):
    distance = (
        (Counter(left) - Counter(right)) + (Counter(right) - Counter(left))
    ).total()
    digests = compute_part_digests(pa.array([left, right]), num_parts)
    for max_distance in (1, 2):
        left_signatures, right_signatures = signatures(digests, max_distance)
        assert (left_signatures == right_signatures).any() or distance > max_distance


def test_dissimilar_words_share_no_signature():
    word_signatures = signatures(
        compute_part_digests(pa.array(["abcdefghijkl", "mnopqrstuvwx"]), 4), 2
    )
    assert not set(word_signatures[0]) & set(word_signatures[1])


def test_groups_match_all_pairs_reference(spark):
    rng = Random(3)
    spellings = (
        "".join(rng.choices("aaabbé😀", k=rng.randint(6, 9))) for _ in range(1500)
    )
    counts = {word: rng.choice([1, 2, 2, 2, 3, 20, 20, 200]) for word in spellings}
    occurrences = spark.createDataFrame(counts.items(), "word string, n int")
    occurrences = occurrences.selectExpr("explode(array_repeat(word, n)) AS word", "n")
    expected = reference_variant_groups(counts)
    assert to_multiset(group_spelling_variants(occurrences)) == to_multiset(expected)
    assert sum(parent not in (None, root) for _, parent, root, *_ in expected) > 5


def test_splits_oversized_anagram_bucket_without_losing_pairs(spark, monkeypatch):
    words = ["commonstart" + "".join(letters) for letters in permutations("abcdef")]
    words += [word[:-2] + "x" + word[-1] for word in words[::9]] + [
        w[:-1] for w in words[::7]
    ]
    max_bucket_sizes = []
    original_verify = part_enum._verified

    def spy_verify(entries):
        max_bucket_sizes.append(
            entries.groupBy("bucket").count().agg({"count": "max"}).first()[0] or 0
        )
        return original_verify(entries)

    monkeypatch.setattr(part_enum, "_verified", spy_verify)
    word_counts = spark.createDataFrame(
        [(word, 1) for word in words], "word string, n long"
    )
    actual = [
        tuple(sorted(pair))
        for pair in collect_rows(
            find_single_edit_pairs(word_counts).select("word", "other")
        )
    ]
    assert to_multiset(actual) == to_multiset(
        [pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)]
    )
    assert max(max_bucket_sizes) <= 32


def test_edge_case_rows(spark, tmp_path):
    long_word = "ab" * 3000
    documents = [
        *[(1, "Spelling, SPELLING " * 5 + "spellung9spellung")] * 2,
        (None, "spelling " * 20 + "spellingx Éléphant Éléphant éléphant"),
        (2, "tiedwora tiedworb " * 20 + "tiedworc tiedworc short short"),
        (
            3,
            f"{long_word} {long_word} {long_word}c {long_word}c "
            + "filler " * 200_000
            + "lastword lastword",
        ),
        (4, None),
        (5, ""),
    ]
    assert to_multiset(
        spelling_variants(spark, write_corpus(spark, tmp_path, documents=documents))
    ) == to_multiset(
        [
            ("spelling", None, "spelling", 40, 1, None),
            ("spellung", "spelling", "spelling", 4, 1, 40),
            ("Éléphant", None, "Éléphant", 2, 0, None),
            ("tiedwora", None, "tiedwora", 20, 2, None),
            ("tiedworb", None, "tiedworb", 20, 2, None),
            ("tiedworc", "tiedwora", "tiedwora", 2, 2, 20),
            (long_word, None, long_word, 2, 1, None),
            (long_word + "c", None, long_word + "c", 2, 1, None),
            ("lastword", None, "lastword", 2, 0, None),
        ]
    )


@pytest.mark.parametrize(
    "words", [[], [(None,), (None,), ("",), ("",)]], ids=["empty", "nulls"]
)
def test_empty_or_null_input_returns_no_rows(spark, words):
    assert (
        group_spelling_variants(spark.createDataFrame(words, "word string")).count()
        == 0
    )


def test_job_matches_reference_sql(spark, sample_book):
    assert_matches_sql(spark, spelling_variants, sample_book)
