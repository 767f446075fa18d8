"""Tests that the non-broadcast plans for large corpora preserve results and limit shuffle size."""

from random import Random

import pytest

from depositlens.llm import jobs, staging
from depositlens.llm.repeated_passages import remove_repeated_passages
from depositlens.operators import graphs
from tests.llm.corpora import assert_matches_sql, generate_random_words, table
from tests.support.comparing import to_multiset
from tests.support.metrics import measure_job


@pytest.fixture
def forbid_broadcasts(configure, monkeypatch):
    """Return a function that disables both automatic and explicit broadcast joins."""

    def disable_broadcasts():
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", -1)

    return disable_broadcasts


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_contamination,
        jobs.near_duplicate_documents,
        jobs.near_duplicate_embeddings,
        jobs.archived_pages,
        jobs.spelling_variants,
    ],
)
def test_jobs_match_reference_sql_without_broadcasts(
    spark, sample_book, forbid_broadcasts, job
):
    forbid_broadcasts()
    assert_matches_sql(spark, job, sample_book)


@pytest.mark.parametrize("job", [jobs.texts_without_repeats, jobs.training_shards])
def test_saturated_filter_does_not_change_results(
    spark, sample_book, forbid_broadcasts, monkeypatch, job
):
    def run_job():
        return to_multiset(job(spark, sample_book).selectExpr("to_json(struct(*))"))

    expected = run_job()
    forbid_broadcasts()
    monkeypatch.setattr(staging, "_MAX_FILTER_WORDS", 4)
    assert run_job() == expected


def test_passage_deduplication_shuffles_less_than_input_size(spark, forbid_broadcasts):
    rng = Random(7)
    lines = [" ".join(generate_random_words(rng, 100)) for _ in range(6000)]
    texts = [
        "\n".join(lines[start : start + 5]) for start in range(0, 6000, 5)
    ] + lines[::100]
    docs = staging.stage(table(spark, "documents", enumerate(texts)), "documents")
    forbid_broadcasts()
    metrics = measure_job(spark, lambda: remove_repeated_passages(docs))
    assert metrics.shuffled_bytes < sum(map(len, texts))
