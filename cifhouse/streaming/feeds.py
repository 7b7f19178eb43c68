"""Streaming file sources and micro-batch scheduling."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cifhouse.runtime.scratch import Scratch
from cifhouse.warehouse import StreamBatch


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        progress: The checkpoint location on shared storage for the query's offsets and state.
        interval: The trigger interval, such as `5 minutes`. If unset, the query processes all available data
            and then stops.
    """

    progress: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, StreamBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(
                batch_df,
                StreamBatch(
                    query_id or uuid.uuid5(uuid.NAMESPACE_URL, self.progress).hex,
                    batch_id,
                ),
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.progress
        )
        return writer.trigger(**trigger).foreachBatch(handle_batch).start()


def watch_folder(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the existing and newly arriving Parquet files in a directory as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as an unordered stream of about `num_batches` micro-batches to simulate a backlog."""
    spark = df.sparkSession
    files_per_batch = max(df.rdd.getNumPartitions(), 1)
    source_dir = Scratch(spark, "replay").path("inbox")
    df.repartition(num_batches * files_per_batch).write.parquet(source_dir)
    return watch_folder(spark, source_dir, df.schema, files_per_batch)
