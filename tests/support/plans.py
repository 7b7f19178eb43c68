"""Helpers for inspecting Spark jobs and the executed plans of collected DataFrames."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_exchange_columns(df: DataFrame) -> set[str]:
    """Return the columns that the plan shuffles or broadcasts. Adaptive query execution must be disabled."""

    def collect_columns(node) -> set[str]:
        columns = (
            set(node.schema().fieldNames())
            if node.nodeName().endswith("Exchange")
            else set()
        )
        return columns.union(
            *(
                collect_columns(node.children().apply(i))
                for i in range(node.children().size())
            )
        )

    return collect_columns(df._jdf.queryExecution().executedPlan())


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Sum a metric over all Parquet scans in the executed plan."""

    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        if name.startswith("Scan parquet"):
            return node.metrics().apply(metric).value()
        return sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
