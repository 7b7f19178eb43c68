"""Reader for text files with one entry id per line."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.functions.ids import trim_id


def read_id_file(spark: SparkSession, path: str) -> DataFrame:
    """Return a forced worklist row for each non-blank line. `path` may be a file or a directory of id files."""
    lines = spark.read.text(path)
    return lines.selectExpr(
        f"{trim_id('value')} AS experiment_id", "true AS is_forced"
    ).filter("experiment_id != ''")
