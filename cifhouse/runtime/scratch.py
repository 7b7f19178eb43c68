"""Materialize intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cifhouse.runtime.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Spark's limit on the number of buckets when writing a table.
MAX_BUCKETS = 100_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    location = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not location:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        location = tempfile.mkdtemp(prefix="cifhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(location)
    return location


class Scratch(Folder):
    """A uniquely named temporary directory. These directories are the only thing that the library ever deletes.

    It is deleted on `release` or when its `with` block exits. With the default `parent`, the checkpoint directory,
    it is deleted on application exit at the latest.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent or get_checkpoint_dir(spark)}/{self.name}")
        self.create()
        if not parent:
            self._fs.deleteOnExit(self._path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def release(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize a DataFrame as Parquet with the given write options, and read it back.

        This truncates the lineage, enables column pruning for each consumer, and gives the planner accurate
        size statistics for choosing between a broadcast and a shuffle.
        """
        path = self.path(uuid.uuid4().hex)
        rows.write.options(**options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def store_bucketed(
        self, rows: DataFrame, key: str, buckets: int, **options: str
    ) -> DataFrame:
        """Like `store`, but bucket by `key` so that grouping or joining on it avoids a shuffle."""
        table_name = f"scratch_{uuid.uuid4().hex}"
        writer = rows.write.options(**options).bucketBy(min(buckets, MAX_BUCKETS), key)
        writer.saveAsTable(table_name, format="parquet", path=self.path(table_name))
        try:
            return self.spark.table(table_name)
        finally:
            # The query plan retains the file location and bucket spec, so the catalog entry can be dropped.
            self.spark.sql(f"DROP TABLE {table_name}")

    def store_measured(
        self, rows: DataFrame, *aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `store`, but also return named aggregate metrics computed in the same pass."""
        return write_with_metrics(rows, self.store, aggregates)


def write_with_metrics(
    rows: DataFrame,
    write_fn: Callable[[DataFrame], DataFrame],
    aggregates: Sequence[str],
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `write_fn`, which returns the stored DataFrame, and compute named aggregate metrics in the same pass."""
    observation = Observation()
    stored_df = write_fn(rows.observe(observation, *map(F.expr, aggregates)))
    # Spark reports no metrics if it optimizes the observed node away, so fall back to a separate aggregation.
    return (
        stored_df,
        observation.get or stored_df.selectExpr(*aggregates).first().asDict(),
    )


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame for the lifetime of the application."""
    return Scratch(rows.sparkSession, prefix).store(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitioning and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
