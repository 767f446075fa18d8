"""Tests that phrase search and contamination detection match a full scan of the documents."""

from hashlib import sha256
from random import Random

import pytest

from depositlens.llm.decontamination import drop_contaminated, measure_contamination
from depositlens.llm.jobs import benchmark_contamination
from depositlens.llm.positional_index import PositionalIndex
from tests.llm.corpora import (
    assert_matches_sql,
    generate_random_words,
    table,
    write_corpus,
)
from tests.support.comparing import to_multiset, collect_rows
from tests.support.metrics import measure_job


def reference_phrase_matches(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        num_matched = 0
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            num_matched += word == phrase[num_matched]
            if num_matched == len(phrase):
                yield start, end
                break


@pytest.mark.parametrize(("slop", "lists"), [(0, 3), (2, 2)])
def test_reopened_index_search_matches_full_scan(spark, tmp_path, slop, lists):
    rng = Random(2)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(60)) for _ in range(30)
    ]
    phrases = {tuple(rng.choices("abcdef", k=rng.randint(1, 5))) for _ in range(60)}
    docs = table(spark, "documents", enumerate(map(", ".join, texts)))
    PositionalIndex.build(docs, str(tmp_path / "index"))

    queries = [(list(phrase),) for phrase in phrases] * 2 + [([],), (None,)]
    matches = PositionalIndex.open(docs, str(tmp_path / "index")).search(
        spark.createDataFrame(queries, "phrase array<string>"), slop=slop, lists=lists
    )
    expected = [
        (doc_id, "".join(phrase), *span)
        for doc_id, words in enumerate(texts)
        for phrase in phrases
        for span in reference_phrase_matches(words, phrase, slop)
    ]
    assert len(expected) > 500
    actual = matches.selectExpr("doc_id", "concat_ws('', phrase)", "start", "end")
    assert to_multiset(actual) == to_multiset(expected)


def test_search_scans_postings_at_most_once_and_prunes_for_single_phrase(
    spark, tmp_path
):
    rng = Random(4)
    vocabulary = generate_random_words(rng, 500)
    texts = [rng.choices(vocabulary, k=2000) for _ in range(50)]
    docs = table(spark, "documents", enumerate(map(" ".join, texts)))
    index = PositionalIndex.build(docs, str(tmp_path / "index"))

    def count_rows_read(*phrases):
        queries = spark.createDataFrame(
            [(phrase,) for phrase in phrases], "phrase array<string>"
        )
        return measure_job(spark, lambda: index.search(queries)).read

    assert count_rows_read(texts[7][100:113]) < 100_000 / 8
    assert count_rows_read(*(text[:3] for text in texts[:25])) < 100_000 * 1.4


def test_contamination_handles_edge_case_rows(spark, tmp_path):
    rng = Random(3)
    item = generate_random_words(rng, 15)
    filler = generate_random_words(rng, 248)
    benchmark = [
        (10, " ".join(item)),
        (9, "Short É"),
        (9, "short É"),
        (None, "no id"),
        (1, None),
    ]
    cases = [
        (1, " ".join(item[:13] + filler[:247]), 260, 13, "10", True),
        (2, " ".join(item[:13] + filler), 261, 13, "10", False),
        (3, " ".join(item[:12]), 12, 0, "", False),
        (4, "_".join(item) + " SHORT-É, short é", 19, 17, "10,9", True),
        (4, "same id, other text", 4, 0, "", False),
        *[(None, "no id", 2, 2, "", True)] * 2,
        (6, None, 0, 0, "", False),
        (7, " ...", 0, 0, "", False),
        (8, "short É " * 30_000, 60_000, 60_000, "9", True),
    ]
    data_dir = write_corpus(
        spark, tmp_path, documents=[c[:2] for c in cases], benchmark=benchmark
    )
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids and item_ids.split(",")),
            sha256(item_ids.encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, _, num_words, num_matched, item_ids, is_contaminated in cases
    ]
    assert to_multiset(benchmark_contamination(spark, data_dir)) == to_multiset(
        expected
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs, benchmark = (
        table(spark, name, [(1, "some text")]) for name in ("documents", "benchmark")
    )
    assert collect_rows(drop_contaminated(docs, table(spark, "benchmark", []))) == [
        (1, "some text")
    ]
    assert measure_contamination(table(spark, "documents", []), benchmark).count() == 0


def test_job_matches_reference_sql(spark, sample_book):
    assert_matches_sql(spark, benchmark_contamination, sample_book)
