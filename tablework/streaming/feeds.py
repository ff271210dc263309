"""File-based streaming sources and helpers for processing them in micro-batches."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablework.session import settings
from tablework.sinks.tables import Batch, Table
from tablework.workspace import work_folder

REPLAY_BATCHES = 3
# Writer name under which tables record streaming batches.
STREAM = "stream"

# Keep state on disk, checkpoint only each batch's changes, and open one store per join task instead of four.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.join.stateFormatVersion": 3,
}


@dataclass(frozen=True)
class Feed:
    """A landing folder for Parquet files, with a limit on files per micro-batch."""

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    def stream(self, schema: str) -> DataFrame:
        """Read the folder as a stream, keeping only the columns in `schema`."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.schema(schema).parquet(self.folder)

    def arrived(self, schema: str) -> DataFrame:
        """Read the files currently in the folder as a static DataFrame."""
        return (
            self.spark.read.option("recursiveFileLookup", True)
            .schema(schema)
            .parquet(self.folder)
        )


def replay(rows: DataFrame, schema: str, batches: int = REPLAY_BATCHES) -> Feed:
    """Replay a table's rows as a feed, unchanged and in arbitrary order. Used to backfill a new job."""
    spark = rows.sparkSession
    column_names = StructType.fromDDL(schema).names
    folder = work_folder(spark, "feed")
    bucket = pmod(xxhash64(*column_names), lit(batches)).alias("delivery")
    rows.select(*column_names, bucket).write.parquet(folder, partitionBy="delivery")
    files = spark.read.schema(schema).parquet(folder).inputFiles()
    return Feed(spark, folder, max(1, math.ceil(len(files) / batches)))


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, Batch], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID, which is stable across replays.

    The query polls for new files every `trigger_interval`, such as '1 minute'. Without an interval,
    it processes all available files and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint_path)
    )
    with settings(stream.sparkSession, _STATE_STORE_SETTINGS):
        return writer.foreachBatch(
            lambda rows, batch_id: process_batch(rows, Batch(STREAM, batch_id))
        ).start()


def start_append_stream(
    stream: DataFrame,
    table: Table,
    trigger_interval: str | None = None,
    output_mode: str = "append",
    append: Callable[[DataFrame, Batch], object] | None = None,
) -> StreamingQuery:
    """Start a query that appends each micro-batch to `table` exactly once.

    `append` overrides the default `table.append`. The checkpoint is stored in the table's folder.
    """

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        if table.has_taken(batch):
            # Spark only updates its state store if the batch is evaluated.
            rows.write.format("noop").mode("append").save()
        else:
            (append or table.append)(rows, batch)

    return start_foreach_batch(
        stream,
        f"{table.path}/_checkpoint",
        process_batch,
        trigger_interval,
        output_mode,
    )
