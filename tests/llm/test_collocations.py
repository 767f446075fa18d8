"""Tests that collocation mining matches a brute-force n-gram count."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from depositlens.llm.collocations import mine_collocations, min_split_score
from depositlens.llm.frequent_phrases import MAX_BROADCAST_BYTES, merge_adjacent
from depositlens.llm.jobs import phrase_collocations
from tests.llm.corpora import assert_matches_sql, with_conflicting_columns
from tests.support.comparing import to_multiset, collect_rows


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def reference_collocations(rows, min_count, top_n):
    """Compute expected collocations for (language, text) rows, comparing all candidate pairs."""
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = tuple(segment.split())
            spans = (
                (i, size) for size in (1, 2, 3, 4) for i in range(len(words) - size + 1)
            )
            counts_by_lang[lang or "und"].update(
                words[i : i + size] for i, size in spans
            )
    result = []
    for lang, freq in counts_by_lang.items():
        candidates = {
            b" ".join(w): w for w in freq if len(w) > 1 and freq[w] >= min_count
        }
        scored = []
        for phrase, words in candidates.items():
            superphrases = (
                w for p, w in candidates.items() if b" %s " % phrase in b" %s " % p
            )
            if all(
                w == words or 100 * freq[w] < 80 * freq[words] for w in superphrases
            ):
                splits = [
                    (freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
                ]
                scores = [2_000_000 * freq[words] // sum(split) for split in splits]
                scored.append(
                    (
                        -min(scores),
                        -freq[words],
                        phrase,
                        splits[scores.index(min(scores))],
                    )
                )
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        for rank, (neg_score, neg_count, phrase, split) in enumerate(
            sorted(scored)[:top_n], 1
        ):
            result.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    *split,
                    total_words,
                    -neg_score,
                )
            )
    return result


@pytest.mark.parametrize(
    "broadcast_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_collocations_match_reference_implementation(spark, configure, broadcast_bytes):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )
    rng = Random(4)
    fragments = [
        *"aaaabbBcdéÉＡ😀",
        "new york city",
        "new york",
        "as well as it is",
        "x y",
    ]
    separators = [" "] * 30 + ["  ", "\t", ". ", ",", "\r\n", "\v", "?!"]

    def generate_text():
        return "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(150)
        )

    rows = [
        (rng.choice(["en", "en", "en", "fr", "und", None]), generate_text())
        for _ in range(60)
    ]
    actual = mine_collocations(
        documents(spark, rows),
        min_count=6,
        top=150,
        max_broadcast_bytes=broadcast_bytes,
    )
    expected = reference_collocations(rows, 6, 150)
    assert to_multiset(actual) == to_multiset(expected)
    assert {len(phrase.split(" ")) for _, _, phrase, *_ in expected} == {2, 3, 4}
    assert Counter(lang for lang, *_ in expected)["en"] == 150


def test_merge_adjacent_does_not_cross_gaps_or_segments():
    columns = np.array([[7, 7, 7, 7, 3, 3], [0, 1, 2, 4, 5, 6], [1, 2, 3, 4, 5, 6]])
    assert collect_rows(pa.table(merge_adjacent(*columns))) == [([1, 2, 3],), ([5, 6],)]
    for size in (0, 1):
        assert collect_rows(pa.table(merge_adjacent(*columns[:, :size]))) == []


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    phrase_count, part_count = 2**62 - 1, 2**62
    min_split = min_split_score(
        lit(phrase_count),
        lit([part_count, part_count + 1]),
        lit([part_count, part_count + 1]),
    )
    assert tuple(spark.range(1).select(min_split).first()[0]) == (
        999_999,
        0,
        part_count,
        part_count,
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_handles_edge_case_rows(spark, broadcast_bytes):
    rows = [
        ("en", None),
        ("en", ""),
        ("en", " .\t,"),
        ("de", "la " * 300_000 + "the end"),
    ]
    rows += [("de", "The END")] * 29 + [(None, "b c. a d")] * 30
    actual = mine_collocations(
        documents(spark, rows), max_broadcast_bytes=broadcast_bytes
    )
    assert sorted(collect_rows(actual)) == [
        ("de", 1, "the end", 30, 30, 30, 300_060, 1_000_000),
        ("de", 2, "la la la la", 299_997, 300_000, 299_998, 300_060, 999_993),
        ("und", 1, "a d", 30, 30, 30, 120, 1_000_000),
        ("und", 2, "b c", 30, 30, 30, 120, 1_000_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mine_collocations(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_book):
    assert_matches_sql(spark, phrase_collocations, sample_book)
