"""Queries for content hashes and the registry of loaded versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifhouse.functions import ids, texts
from cifhouse.operators import registry
from cifhouse.operators.extract import FETCH_ORDER
from cifhouse.operators.grouping import aggregate, get_latest_per_key
from cifhouse.operators.joins import skew_join
from cifhouse.operators.ordering import number_rows
from cifhouse.plans.refresh import merge_change_log
from cifhouse.queries import FEED_RUN_TS
from cifhouse.queries.shared_sql import VERSIONS_CTE
from cifhouse.sources.dataset import Dataset


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash of each fetched text after normalizing line endings."""
    return _read_fetched_versions(Dataset(spark, data_dir)).drop("fetched_ts")


CONTENT_HASH_SQL = (
    f"WITH {VERSIONS_CTE} SELECT fetch_id, experiment_id, hash_sum FROM versions"
)


def registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry rows whose ID and hash match a fetched version."""
    dataset = Dataset(spark, data_dir)
    return registry.filter_registered_versions(
        dataset.table("registry"), _read_fetched_versions(dataset)
    )


REGISTRY_LOOKUP_SQL = f"""
WITH {VERSIONS_CTE}
SELECT experiment_id, hash_sum, run_ts FROM registry SEMI JOIN versions USING (experiment_id, hash_sum)"""


def already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches whose version is already loaded."""
    dataset = Dataset(spark, data_dir)
    return registry.filter_registered_versions(
        _read_fetched_versions(dataset).drop("fetched_ts"), dataset.table("registry")
    )


ALREADY_LOADED_SQL = f"""
WITH {VERSIONS_CTE}
SELECT experiment_id, hash_sum, fetch_id FROM versions SEMI JOIN registry USING (experiment_id, hash_sum)"""


def registry_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registry rows that match each fetch's ID and hash."""
    dataset = Dataset(spark, data_dir)
    match_counts = registry.with_match_counts(
        _read_fetched_versions(dataset), dataset.table("registry")
    )
    return match_counts.selectExpr(
        "fetch_id", "experiment_id", "match_count", "match_count > 0 AS is_present"
    )


REGISTRY_MATCH_COUNT_SQL = f"""
WITH {VERSIONS_CTE}
SELECT fetch_id, experiment_id, count(run_ts) AS match_count, count(run_ts) > 0 AS is_present
FROM versions LEFT JOIN registry USING (experiment_id, hash_sum) GROUP BY fetch_id, experiment_id"""


def run_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log row for each entry's latest fetched version, all with the same run timestamp."""
    versions = _read_fetched_versions(Dataset(spark, data_dir)).filter(
        "hash_sum IS NOT NULL"
    )
    return registry.build_change_log_rows(
        get_latest_per_key(versions, ["experiment_id"], FETCH_ORDER), FEED_RUN_TS
    )


RUN_TIMESTAMP_SQL = f"""
WITH {VERSIONS_CTE}
SELECT experiment_id, TIMESTAMPTZ '{FEED_RUN_TS}' AS run_ts, arg_max(hash_sum, (fetched_ts, fetch_id)) AS hash_sum
FROM versions WHERE hash_sum IS NOT NULL GROUP BY experiment_id"""


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log into the stored registry and return each registry row with its merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("registry", "change_log")
    upserted_rows = registry.build_upserted_rows(
        dataset.table("registry"), dataset.table("change_log")
    )
    merge_change_log(warehouse)
    merge_actions = aggregate(
        upserted_rows, ["experiment_id"], "min(merge_action) AS merge_action"
    )
    return skew_join(
        warehouse.read("registry"), merge_actions, ["experiment_id"]
    ).fillna({"merge_action": "kept"})


REGISTRY_UPSERT_SQL = """
WITH logged AS (
    SELECT * FROM change_log
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY run_ts DESC, hash_sum DESC) = 1)
SELECT logged.*, 'updated' AS merge_action FROM logged JOIN registry USING (experiment_id)
UNION ALL SELECT *, 'inserted' FROM logged ANTI JOIN registry USING (experiment_id)
UNION ALL SELECT *, 'kept' FROM registry ANTI JOIN logged USING (experiment_id)"""


def registry_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registry rows, numbered from the latest load to the earliest."""
    registry_rows = Dataset(spark, data_dir).table("registry")
    return number_rows(
        registry_rows,
        [F.desc("run_ts"), "experiment_id", "hash_sum"],
        "list_position",
        split_ties=True,
    )


REGISTRY_BY_RECENCY_SQL = """
SELECT row_number() OVER (ORDER BY run_ts DESC, experiment_id, hash_sum) AS list_position, * FROM registry"""


def _read_fetched_versions(dataset: Dataset) -> DataFrame:
    return dataset.table("fetched_files").selectExpr(
        "fetch_id",
        f"{ids.normalize_id('experiment_id')} AS experiment_id",
        "fetched_ts",
        f"{texts.content_hash('cif_text')} AS hash_sum",
    )
