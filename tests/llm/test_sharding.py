"""Tests that shards are balanced, contiguous, stratified by source and independent of partitioning."""

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from depositlens.llm.jobs import training_shards
from depositlens.llm.sharding import assign_shards, write_shards
from depositlens.sources.tables import table_path
from tests.llm.corpora import with_conflicting_columns
from tests.support.comparing import to_multiset, collect_rows

SOURCE_EXPR = """CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL WHEN id % 11 = 0 THEN ''
    ELSE string(id % 5) END AS source"""


@pytest.fixture
def docs(spark):
    return spark.range(5003, numPartitions=3).selectExpr(
        "id doc_id", SOURCE_EXPR, "'same' text"
    )


def assert_contiguous_and_balanced(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (n, slot) for n in range(num_shards) for slot in range(sizes[n])
    ]
    assert max(sizes.values()) - min(sizes[n] for n in range(num_shards)) <= 1


def test_shards_are_stratified_by_source(docs):
    rows = collect_rows(assign_shards(docs, 16).drop("text"))
    assert sorted(row[:2] for row in rows) == collect_rows(docs.drop("text"))
    assert_contiguous_and_balanced([row[2:] for row in rows], 16)
    counts = Counter(row[1:3] for row in rows)
    for source, total in Counter(row[1] for row in rows).items():
        assert all(abs(counts[source, shard] - total / 16) <= 2 for shard in range(16))


def test_assignments_match_two_sort_reference(docs):
    def uniform_hash_expr(columns):
        return f"shiftrightunsigned(xxhash64(0, {columns}), 11) / pow(2, 53)"

    shuffled = sorted(
        collect_rows(
            docs.selectExpr(uniform_hash_expr("doc_id, text"), "doc_id", "source")
        )
    )
    offsets = dict(
        collect_rows(
            docs.selectExpr("source", uniform_hash_expr("coalesce('=' || source, '')"))
        )
    )
    sizes = Counter(source for *_, source in shuffled)
    ranks = Counter()
    fractional_ranks = []
    for _, doc_id, source in shuffled:
        fractional_ranks.append(
            ((ranks[source] + offsets[source]) / sizes[source], doc_id)
        )
        ranks[source] += 1
    actual = collect_rows(
        assign_shards(docs, 16).orderBy("shard", "slot").select("doc_id")
    )
    assert actual == [(doc_id,) for _, doc_id in sorted(fractional_ranks)]


def test_result_depends_on_seed_not_partitioning(docs, configure):
    baseline = to_multiset(assign_shards(docs, 7))
    assert len(baseline & to_multiset(assign_shards(docs, 7, seed=1))) < 20
    configure({"spark.sql.shuffle.partitions": "3"})
    assert to_multiset(assign_shards(docs.repartition(5), 7)) == baseline


def test_part_files_are_sorted_by_slot(docs, tmp_path):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"), rows_per_file=1000)
    files = sorted(tmp_path.glob("shards/shard=1/part=*/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert (len(files), slots) == (3, list(range(2501)))


def test_edge_case_rows(spark, tmp_path):
    rows = [(1, "é", "a")] * 9 + [
        (None, None, None),
        (1, "", "a"),
        (2, "x" * 3_000_000, "b"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = with_conflicting_columns(docs).selectExpr(
        "*", "'old' AS shard", "'old' AS slot"
    )
    docs.write.parquet(table_path(str(tmp_path), "documents"))

    sharded_df = training_shards(spark, str(tmp_path))
    contents = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    expected = [
        (doc_id, len(data) + 1, crc32(data), "rows", None) for doc_id, data in contents
    ]
    assert to_multiset(sharded_df.drop("shard", "slot", "source")) == to_multiset(
        expected
    )
    assert_contiguous_and_balanced(collect_rows(sharded_df.select("shard", "slot")), 16)
    empty_df = assign_shards(docs.limit(0), 4)
    assert (empty_df.columns, empty_df.count()) == (docs.columns, 0)
