"""Publish deduplicated tables for analysis, limited to registered entries that have not been superseded."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifhouse.analytics.supersession import get_supersession_edges
from cifhouse.functions.quoting import identifier
from cifhouse.operators.joins import skew_join
from cifhouse.runtime.concurrency import run_concurrently
from cifhouse.runtime.scratch import Scratch
from cifhouse.warehouse import Warehouse

# Why a row was quarantined: `unregistered`, `superseded` or `doubled` (a duplicate).
QUARANTINE_REASON_COLUMN = "set_aside_reason"


def quarantine_table_name(table_name: str) -> str:
    return f"{table_name}_set_aside"


def publish_current(
    registry_df: DataFrame, bronze_tables: Mapping[str, DataFrame], target: Warehouse
) -> None:
    """Write a clean copy of each bronze table to `target`, plus a quarantine table of excluded rows and reasons.

    Rows that differ only in `seq_id` are deduplicated, keeping the lowest. Previously published tables are replaced.
    """
    with Scratch(target.spark, "publish") as scratch:
        registered_df = scratch.store(
            _get_registered_entries(registry_df, bronze_tables.get("bronze_obs_spr"))
        )
        staging_jobs = (
            partial(scratch.store, _with_quarantine_reason(df, registered_df))
            for df in bronze_tables.values()
        )
        tables = {}
        for name, df in zip(
            bronze_tables, run_concurrently(target.spark, *staging_jobs), strict=True
        ):
            tables[name] = df.filter(f"{QUARANTINE_REASON_COLUMN} IS NULL").drop(
                QUARANTINE_REASON_COLUMN
            )
            tables[quarantine_table_name(name)] = df.filter(
                f"{QUARANTINE_REASON_COLUMN} IS NOT NULL"
            )
        target.adopt(tables, replace=True)


def _get_registered_entries(
    registry_df: DataFrame, obs_spr_df: DataFrame | None
) -> DataFrame:
    """Return the distinct registered ids with an `is_superseded` flag."""
    registered_df = registry_df.select("experiment_id").distinct()
    if obs_spr_df is None:
        return registered_df.withColumn("is_superseded", F.lit(False))
    superseded_df = (
        get_supersession_edges(obs_spr_df)
        .selectExpr("old_id AS experiment_id", "true AS is_superseded")
        .distinct()
    )
    return registered_df.join(superseded_df, "experiment_id", "left").fillna(False)


def _with_quarantine_reason(df: DataFrame, registered_df: DataFrame) -> DataFrame:
    columns = list(map(identifier, df.columns))
    deduplicated_df = df.groupBy(*map(identifier, df.drop("seq_id").columns)).agg(
        F.min("seq_id").alias("seq_id")
    )
    flagged_df = df.join(
        deduplicated_df.selectExpr("seq_id", "true AS is_first"), "seq_id", "left"
    )
    return skew_join(flagged_df, registered_df, ["experiment_id"]).selectExpr(
        *columns,
        f"""CASE WHEN is_superseded IS NULL THEN 'unregistered'
                 WHEN is_superseded THEN 'superseded'
                 WHEN is_first IS NULL THEN 'doubled' END AS {QUARANTINE_REASON_COLUMN}""",
    )
