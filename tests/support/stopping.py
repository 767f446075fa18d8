"""Fault injection that interrupts a job between writing a commit's data and its commit marker."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from depositlens.sources.folders import create_file


@contextmanager
def stopped_at(commit: str) -> Iterator[None]:
    """Expect the block to be stopped on reaching a commit such as `reports/commit_no=1`."""

    def create_file_or_fail(spark: SparkSession, path: str) -> None:
        if f"/{commit}/" in path and path.endswith("_COMMITTED"):
            raise InterruptedError("stopped by the test")
        create_file(spark, path)

    with (
        patch("depositlens.sources.store.create_file", create_file_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
