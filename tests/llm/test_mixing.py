"""Tests that targets match reference water-filling and sampling meets them as closely as whole rows allow."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from depositlens.llm.jobs import source_mixture
from depositlens.llm.mixing import mix_sources, explode_epochs
from depositlens.sources.tables import table_path
from tests.llm.corpora import with_conflicting_columns
from tests.support.comparing import to_multiset, collect_rows
from tests.support.metrics import measure_job

RNG = Random(5)
SOURCES = ["hot"] * 12 + ["a", "a", "b", "c", "d", "e", "", None]
ROWS = [(n, RNG.choice(SOURCES), RNG.choice([0, 1, 5, 40, 300])) for n in range(4000)]
WEIGHTS = {"hot": 1, "a": 9, "b": 1, "c": 0.2, "d": 0.05, "": 0.11, None: 0.12}


def run_mix_sources(spark, rows=ROWS, weights=WEIGHTS, partitions=3, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    source_weights = [(source, float(weight)) for source, weight in weights.items()]
    source_weights = spark.createDataFrame(
        source_weights, "source string, weight double"
    )
    return mix_sources(docs.repartition(partitions), source_weights, **options)


def reference_targets(sizes, weights, epochs, max_epochs):
    """Compute water-filling targets with exact fractions, capping one source at a time."""
    uncapped = {
        source: Fraction(weights[source]) for source in sizes if source in weights
    }
    targets, budget = dict.fromkeys(sizes, 0), Fraction(epochs) * sum(sizes.values())
    while uncapped:
        targets |= {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            break
        targets[over_cap[0]] = max_epochs * sizes[over_cap[0]]
        budget -= targets[over_cap[0]]
        del uncapped[over_cap[0]]
    return targets


@pytest.mark.parametrize(
    ("epochs", "max_epochs"), [(1.5, 2), (0.3, 1), (2.5, 4), (9, 2)]
)
def test_sampling_matches_sorted_scan_of_each_source(spark, epochs, max_epochs):
    result = run_mix_sources(spark, epochs=epochs, max_epochs=max_epochs)
    rows = result.orderBy(shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1)).collect()
    sizes = Counter()
    cumulative_sizes = Counter()
    sampled_sizes = Counter()
    for _, source, size in ROWS:
        sizes[source] += size
    targets = reference_targets(sizes, WEIGHTS, epochs, max_epochs)
    for row in rows:
        full_epochs, remainder = divmod(targets[row.source], sizes[row.source])
        assert row.repeats == full_epochs + (
            remainder > 0 and cumulative_sizes[row.source] + row.size / 2 <= remainder
        )
        assert (row.source_size, row.repeats <= max_epochs) == (sizes[row.source], True)
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        cumulative_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.repeats
    assert len(rows) == len(ROWS)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 300 / 2 for source in sizes
    )


def test_result_depends_on_seed_not_partitioning(spark, configure):
    baseline = run_mix_sources(spark)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        to_multiset(baseline)
        == to_multiset(run_mix_sources(spark, ROWS[::-1], partitions=7))
        != to_multiset(run_mix_sources(spark, seed=1))
    )
    epochs = [
        (row.doc_id, n + 1) for row in baseline.collect() for n in range(row.repeats)
    ]
    assert to_multiset(
        explode_epochs(baseline).select("doc_id", "epoch")
    ) == to_multiset(epochs)


def test_skewed_source_avoids_full_shuffle_and_python_udfs(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "id % 90 AS size"
    )
    weights = spark.sql("SELECT 'hot' AS source, 1 AS weight")
    assert (
        measure_job(spark, lambda: mix_sources(docs, weights)).shuffled < 200_000 / 10
    )
    plan = mix_sources(docs, weights)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_edge_case_rows(spark, tmp_path):
    documents = [
        (1, "one\ttwo two three\n", "Z"),
        *[(2, "x y", "a")] * 2,
        (None, None, "a"),
        (4, "", "Ａ"),
        (5, "z", "😀"),
        (6, "word " * 200_000, None),
    ]
    docs = spark.createDataFrame(documents, "doc_id long, text string, source string")
    docs = with_conflicting_columns(docs).withColumns(
        {"size": lit("s"), "target": lit("t")}
    )
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    assert to_multiset(
        source_mixture(spark, str(tmp_path)).drop("source")
    ) == to_multiset(
        [
            (1, 3, 3, 6.0, 6, 2),
            *[(2, 2, 4, 8.0, 4, 2)] * 2,
            (None, 0, 4, 8.0, 0, 2),
            (4, 0, 0, 0.0, 0, 0),
            (5, 1, 1, 2.0, 2, 2),
            (6, 200_000, 200_000, 299_996.0, 200_000, 1),
        ]
    )


def test_preserves_extra_columns_and_treats_invalid_weights_and_sizes_as_zero(spark):
    docs = [
        (1, "a", 10),
        (2, "a", None),
        (3, "a", -4),
        (4, "b", 10),
        (5, "c", 10),
        (6, "d", 10),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, source string, size long")
    docs = with_conflicting_columns(docs).withColumns(
        {"draw": lit(1), "repeats": lit("old")}
    )
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", None),
        ("c", float("nan")),
        ("d", -1.0),
        ("e", 5.0),
    ]
    result = mix_sources(
        docs, spark.createDataFrame(weights, "source string, weight double")
    )
    assert result.columns == [*docs.columns[:-1], "source_size", "target", "repeats"]
    assert [n for _, n in sorted(collect_rows(result.select("doc_id", "repeats")))] == [
        2,
        2,
        2,
        0,
        0,
        0,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    assert source_mixture(spark, str(tmp_path)).count() == 0


def test_source_weights_cycle_through_five_two_one(spark, sample_book):
    rows = source_mixture(spark, sample_book).collect()
    sizes = {row.source: row.source_size for row in rows}
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = {
        source: float(n)
        for source, n in reference_targets(sizes, weights, 1.5, 2).items()
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets, rel=1e-12)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
