"""Tests for atomic, idempotent table writes and for scratch data in the checkpoint directory."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from depositlens.operators.rows import create_literal_df
from depositlens.sources.scratch import (
    materialize,
    new_scratch_path,
    get_scratch_root,
    temporary_folders,
)
from depositlens.sources.store import FULL_COMMIT, DatePartitionedTable, StoredTable
from tests.support.comparing import to_multiset

SCHEMA = {"key": "string", "value": "int"}
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, list(SCHEMA), values)


def test_table_starts_empty_and_supports_append_and_overwrite(spark, store_dir, rows):
    table = StoredTable(spark, store_dir, SCHEMA)
    assert (table.read().dtypes, table.read().count()) == (list(SCHEMA.items()), 0)
    table.add(rows(("a", 1)))
    table.add(rows(("a", 1)))
    before_overwrite_df = table.read()
    table.replace(rows(("b", 2)))
    assert to_multiset(table.read()) == to_multiset([("b", 2)])
    assert to_multiset(before_overwrite_df) == to_multiset([("a", 1), ("a", 1)])


def test_upserts_replace_by_key_and_survive_compaction(spark, store_dir, rows):
    table = StoredTable(spark, store_dir, SCHEMA, keys=["key"])
    table.add(rows(("a", 1), (None, 2), ("c", 3)), number=9)
    table.add(rows(("a", None), (None, 5)), number=10)
    expected = to_multiset([("a", None), (None, 5), ("c", 3)])
    assert to_multiset(table.read()) == expected

    table.compact()
    assert (len(table.live_commits()), to_multiset(table.read())) == (1, expected)
    assert table.superseded_folders() == [f"file:{store_dir}/commit_no=9"]
    assert to_multiset(table.added_by(10)) == to_multiset([("a", None), (None, 5)])


def test_replayed_write_is_skipped(spark, store_dir, rows):
    table = StoredTable(spark, store_dir, SCHEMA)
    for commit_no in (0, 0, 1, 1):
        table.add(rows(("a", commit_no)), commit_no)
    assert to_multiset(table.read()) == to_multiset([("a", 0), ("a", 1)])


def test_failed_write_leaves_table_unchanged(spark, store_dir, rows):
    table = StoredTable(spark, store_dir, SCHEMA)
    table.replace(rows(("a", 1)))
    with pytest.raises(InterruptedError), table.committing(FULL_COMMIT) as commit_dir:
        rows(("half written", 2)).write.parquet(commit_dir)
        raise InterruptedError
    assert to_multiset(table.read()) == to_multiset([("a", 1)])
    table.add(rows(("b", 3)))
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 3)])


def test_empty_dataframe_overwrites_only_target_partition(spark, store_dir):
    table = DatePartitionedTable(
        spark, store_dir, {"day": "date", "value": "int"}, "day"
    )
    df = create_literal_df(spark, ["day", "value"], [(JANUARY, 1), (FEBRUARY, 2)])
    table.replace(df, [JANUARY, FEBRUARY])
    table.replace(df.where(lit(False)), [JANUARY])
    assert to_multiset(table.read([JANUARY, FEBRUARY])) == to_multiset([(FEBRUARY, 2)])
    with pytest.raises(LookupError, match="2024-03-31"):
        table.read([date(2024, 3, 31)])


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    (file,) = materialize(rows(("a", 1)), "example").inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_scope_removes_only_its_own_dirs_even_on_failure(spark):
    def create_scratch_dir():
        scratch_dir = Path(new_scratch_path(spark, "example"))
        (scratch_dir / "part").mkdir(parents=True)
        return scratch_dir

    existing_dir = create_scratch_dir()
    with pytest.raises(InterruptedError), temporary_folders(spark) as run_unscoped:
        with temporary_folders(
            spark
        ) as run_in_outer_scope, ThreadPoolExecutor() as pool:
            inner_dir = create_scratch_dir()
            outer_dir = run_in_outer_scope(create_scratch_dir)
            other_thread_dir = pool.submit(create_scratch_dir).result()
        assert (inner_dir.exists(), outer_dir.exists()) == (False, True)
        unscoped_dir = run_unscoped(create_scratch_dir)
        raise InterruptedError
    assert not outer_dir.exists()
    assert all(path.exists() for path in (existing_dir, other_thread_dir, unscoped_dir))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
