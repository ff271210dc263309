"""Streaming ingestion of CSV files from a landing folder.

Producers write to a name that starts with `_` or `.` and rename the file once it is complete, so
the stream skips those names. It also skips empty files. `FileLoader.load_folder` includes both.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tablework.operators.records import ACCEPTED
from tablework.plans.loads.files import goods_loader
from tablework.sinks.loader import FileLoader
from tablework.sinks.tables import Batch, create_work_table
from tablework.sources.databases import FolderDatabase
from tablework.sources.delimited import split_records
from tablework.sources.text import add_line_order, scan_lines
from tablework.sources.uploads import Inbox, identify_csv_upload
from tablework.streaming.feeds import REPLAY_BATCHES, start_foreach_batch
from tablework.workspace import work_folder


def read_line_stream(
    spark: SparkSession, folder: str, sep: str = ",", files_per_batch: int = 1000
) -> DataFrame:
    """Stream the lines of files arriving in `folder`, adding the delimiter as a `sep` column."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return scan_lines(reader, folder).withColumn("sep", lit(sep))


def start_load_stream(
    lines: DataFrame, loader: FileLoader, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start loading a line stream. Micro-batches contain whole files, and the manifest deduplicates replayed files."""

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        ordered_df = add_line_order(batch_df)
        files = ordered_df.selectExpr("file", "'csv' AS file_type").distinct()
        loader.load(files, lambda _: split_records(ordered_df, col("sep")))

    return start_foreach_batch(
        lines, f"{loader.folder}/_checkpoint", process_batch, trigger_interval
    )


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV uploads from a landing folder into a table and return the load log."""
    uploads = FolderDatabase(spark, data_dir)["upload_files"]
    inbox = Inbox(uploads, work_folder(spark, "inbox"), "csv")
    files_per_batch = max(1, math.ceil(inbox.file_count / REPLAY_BATCHES))
    lines = identify_csv_upload(
        read_line_stream(spark, inbox.folder_of("csv"), files_per_batch=files_per_batch)
    )

    loader = goods_loader(create_work_table(spark, "loaded_goods"))
    start_load_stream(lines, loader).awaitTermination()
    if not loader.manifest.exists():
        # No files arrived, so run an empty load to initialize the manifest schema.
        loader.load(
            uploads.selectExpr("file_id AS file", "file_type").filter("false"),
            lambda _: inbox.csv_records(),
        )
    return loader.manifest.read().selectExpr(
        "file AS file_id",
        f"verdict = '{ACCEPTED}' AS accepted",
        "loaded_rows",
        "rejected_rows",
        "price_total",
    )
