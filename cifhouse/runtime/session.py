"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# These settings do not affect results. They display timestamps in UTC, force skew join optimization, keep a few
# thousand sketches in memory before falling back to sort-based aggregation, and speed up planning and code
# generation for a run's many small queries.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(app_name: str = "cifhouse") -> SparkSession:
    """Return the active session, or create one on the master set by `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(map=DEFAULT_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()
