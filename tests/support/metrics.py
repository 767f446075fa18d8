"""Helpers for measuring Spark input and shuffle volume across eager jobs and the final plan."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id


class JobMetrics(NamedTuple):
    """Input record count, shuffle write record count and shuffle write bytes."""

    read: int
    shuffled: int
    shuffled_bytes: int


def measure_job(spark: SparkSession, job: Callable[[], DataFrame]) -> JobMetrics:
    """Build and fully evaluate the job's DataFrame, and return metrics summed over all stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        job().write.format("noop").mode("overwrite").save()
    finally:
        sc.removeJobTag(tag)

    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    tracked_ids = (
        stage_id for stage_id in stage_ids if sc.statusTracker().getStageInfo(stage_id)
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_ids
    ]
    return JobMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def get_max_task_share(df: DataFrame, column: str) -> float:
    """Return the fraction of rows produced by the largest task when computing `column`."""
    tasks = df.groupBy(spark_partition_id()).agg(count("*"), F.max(column)).collect()
    return max(task[1] for task in tasks) / sum(task[1] for task in tasks)
