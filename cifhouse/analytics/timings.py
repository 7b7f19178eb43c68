"""Load performance reports built from the stage timing log, which may contain duplicate rows."""

from pyspark.sql import DataFrame

from cifhouse.functions.values import is_finite
from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import skew_join

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def measurements(timings: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated timings with finite durations, selecting only the columns the caller needs."""
    return (
        timings.filter(is_finite("elapsed_s"))
        .select("timing_id", "stage", "elapsed_s", *columns)
        .distinct()
    )


def mean_by_stage(timings: DataFrame) -> DataFrame:
    """Compute the mean duration per stage, or null for stages with no finite measurements."""
    cleaned = timings.selectExpr(
        "timing_id",
        "stage",
        f"if({is_finite('elapsed_s')}, elapsed_s, NULL) AS seconds",
    )
    return aggregate(
        cleaned.distinct(),
        ["stage"],
        "count(seconds) AS measurements",
        "avg(seconds) AS mean_seconds",
    )


def percentiles_by_stage(timings: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 durations per stage, using mergeable quantile sketches to avoid a full sort."""
    stage_stats = aggregate(
        measurements(timings),
        ["stage"],
        "count(*) AS measurements",
        f"approx_percentile(elapsed_s, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY}) AS found",
    )
    return stage_stats.selectExpr(
        "stage",
        "measurements",
        "found[0] AS p50_seconds",
        "found[1] AS p95_seconds",
        "found[2] AS p99_seconds",
    )


def sum_time_by_run(timings: DataFrame) -> DataFrame:
    """Return each stage's total duration per run, its fraction of the run total and its slowest entry."""
    stage_stats = aggregate(
        measurements(timings, "run_id", "experiment_id", "table_name"),
        ["run_id", "stage"],
        "count(*) AS measurements",
        "sum(elapsed_s) AS total_seconds",
        "max(elapsed_s) AS max_seconds",
        "min_by(struct(experiment_id, table_name), struct(-elapsed_s, timing_id)) AS slowest",
    )
    return stage_stats.selectExpr(
        "run_id",
        "stage",
        "measurements",
        "total_seconds",
        "try_divide(total_seconds, sum(total_seconds) OVER (PARTITION BY run_id)) AS run_share",
        "max_seconds",
        "slowest.experiment_id AS slowest_entry",
        "slowest.table_name AS slowest_table",
    )


def fit_time_to_size(timings: DataFrame, poly_seq: DataFrame) -> DataFrame:
    """For each stage, fit a least-squares regression of an entry's duration per run on its sequence row count."""
    observations = aggregate(
        measurements(
            timings.filter("experiment_id IS NOT NULL"), "run_id", "experiment_id"
        ),
        ["run_id", "experiment_id", "stage"],
        "sum(elapsed_s) AS y",
    )
    row_counts = aggregate(poly_seq, ["experiment_id"], "double(count(*)) AS x")
    moments = aggregate(
        skew_join(observations, row_counts, ["experiment_id"]).fillna({"x": 0}),
        ["stage"],
        "count(*) AS observations",
        "avg(x) AS mean_x",
        "avg(y) AS mean_y",
        "var_pop(y) AS variance_y",
        "covar_pop(x, y) AS covariance",
        "CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS slope",
    )
    return moments.selectExpr(
        "stage",
        "observations",
        "mean_y - slope * mean_x AS base_seconds",
        "slope AS seconds_per_row",
        "CASE WHEN slope IS NOT NULL THEN sqrt(greatest(variance_y - slope * covariance, 0)) END AS rmse_seconds",
    )
