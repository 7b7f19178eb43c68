"""Version lookups and upserts for the registry.

The registry has no uniqueness constraint, so every function here tolerates duplicate ids.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from cifhouse.functions.quoting import timestamp_literal
from cifhouse.operators.grouping import aggregate, get_latest_per_key
from cifhouse.operators.joins import skew_join

VERSION_KEY = ["experiment_id", "hash_sum"]


def with_match_counts(versions_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Add `match_count`, the number of registry rows with the same id and hash."""
    counts_df = aggregate(registry_df, VERSION_KEY, "count(*) AS match_count")
    return skew_join(versions_df, counts_df, VERSION_KEY).fillna({"match_count": 0})


def filter_registered_versions(
    versions_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Return the rows whose id and hash match a registry row."""
    return skew_join(
        versions_df,
        registry_df.select(*VERSION_KEY).distinct(),
        VERSION_KEY,
        "left_semi",
    )


def get_latest_loads(loads_df: DataFrame) -> DataFrame:
    """Return the latest row per id by `run_ts`, breaking ties by the greatest hash."""
    return get_latest_per_key(loads_df, ["experiment_id"], ["run_ts", "hash_sum"])


def build_change_log_rows(
    loaded_df: DataFrame, run_ts: datetime, *extra_cols: str
) -> DataFrame:
    """Build change log rows for the entries loaded in one run, including any `extra_cols`."""
    return loaded_df.selectExpr(
        "experiment_id",
        f"{timestamp_literal(run_ts)} AS run_ts",
        "hash_sum",
        *extra_cols,
    )


def get_registry_rows(registry_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the registry rows for the given entries. For a small set, the registry is scanned but not shuffled."""
    return skew_join(
        registry_df,
        entries_df.select("experiment_id").distinct(),
        ["experiment_id"],
        "left_semi",
    )


def build_upserted_rows(registry_df: DataFrame, change_log_df: DataFrame) -> DataFrame:
    """Build the post-merge registry rows for ids in the change log, with `merge_action` (updated or inserted).

    Every matching registry row takes the timestamp and hash of its id's latest change log row.
    """
    latest_df = get_latest_loads(change_log_df)
    updated_df = skew_join(
        registry_df.select("experiment_id"), latest_df, ["experiment_id"], "inner"
    )
    inserted_df = latest_df.join(
        updated_df.select("experiment_id").distinct(), "experiment_id", "left_anti"
    )
    return updated_df.selectExpr("*", "'updated' AS merge_action").unionByName(
        inserted_df.selectExpr("*", "'inserted' AS merge_action")
    )
