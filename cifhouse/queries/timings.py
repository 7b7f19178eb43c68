"""Queries for load stage durations."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.analytics import timings
from cifhouse.sources.dataset import Dataset

VALID_TIMINGS_CTE = (
    "measured AS (SELECT DISTINCT * FROM stage_timings WHERE isfinite(elapsed_s))"
)


def stage_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean duration of each stage."""
    return timings.mean_by_stage(Dataset(spark, data_dir).table("stage_timings"))


STAGE_MEAN_SQL = """
SELECT stage, count(*) FILTER (isfinite(elapsed_s)) AS measurements,
       avg(elapsed_s) FILTER (isfinite(elapsed_s)) AS mean_seconds
FROM (SELECT DISTINCT * FROM stage_timings) GROUP BY stage"""


def stage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of each stage's duration."""
    return timings.percentiles_by_stage(Dataset(spark, data_dir).table("stage_timings"))


def run_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's duration by stage, with the slowest entry in each stage."""
    return timings.sum_time_by_run(Dataset(spark, data_dir).table("stage_timings"))


RUN_TIMING_REPORT_SQL = f"""
WITH {VALID_TIMINGS_CTE}
SELECT run_id, stage, count(*) OVER in_stage AS measurements, sum(elapsed_s) OVER in_stage AS total_seconds,
       sum(elapsed_s) OVER in_stage / nullif(sum(elapsed_s) OVER (PARTITION BY run_id), 0) AS run_share,
       elapsed_s AS max_seconds, experiment_id AS slowest_entry, table_name AS slowest_table
FROM measured WINDOW in_stage AS (PARTITION BY run_id, stage)
QUALIFY row_number() OVER (PARTITION BY run_id, stage ORDER BY elapsed_s DESC, timing_id) = 1"""


def load_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stage's fixed and per-row time by linear regression, for load planning."""
    dataset = Dataset(spark, data_dir)
    return timings.fit_time_to_size(
        dataset.table("stage_timings"), dataset.table("bronze_entity_poly_seq")
    )


LOAD_TIME_MODEL_SQL = f"""
WITH {VALID_TIMINGS_CTE},
points AS (
    SELECT stage, sum(elapsed_s) AS y,
           (SELECT count(*) FROM bronze_entity_poly_seq s WHERE s.experiment_id = measured.experiment_id) AS x
    FROM measured WHERE experiment_id IS NOT NULL GROUP BY run_id, experiment_id, stage),
lines AS (
    SELECT stage, regr_intercept(y, x) AS base_seconds, regr_slope(y, x) AS seconds_per_row
    FROM points GROUP BY stage HAVING count(DISTINCT x) > 1)
SELECT stage, count(*) AS observations, base_seconds, seconds_per_row,
       sqrt(avg((y - base_seconds - seconds_per_row * x) ** 2)) AS rmse_seconds
FROM points LEFT JOIN lines USING (stage) GROUP BY stage, base_seconds, seconds_per_row"""
