"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir`.

Data written there outlives any executor. Only what was made inside `temporary_folders` is removed
again. The rest stays, because a lazy result may still read it; give the folder an expiry rule.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from depositlens.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Paths created in the current thread's innermost `temporary_folders` block.
_temp_folders: ContextVar[list[str]] = ContextVar("temporary")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(
        Path(tempfile.mkdtemp(prefix="depositlens-")).as_uri()
    )
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    path = f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"
    if (temp_paths := _temp_folders.get(None)) is not None:
        temp_paths.append(path)
    return path


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[Callable]:
    """On exit, delete only the paths this thread created with `new_scratch_path` in the block.

    Yields `run_in_outer_context(func, *args)`, which calls a function whose scratch paths outlive
    the block.
    """
    run_in_outer_context = copy_context().run
    temp_paths = []
    token = _temp_folders.set(temp_paths)
    try:
        yield run_in_outer_context
    finally:
        _temp_folders.reset(token)
        for path in temp_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a scratch path as Parquet and read it back.

    This truncates the lineage and freezes nondeterministic results. Unlike a checkpoint, it also
    gives the optimizer accurate size statistics for choosing between broadcast and shuffle joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
