"""Detect duplicate uploads by content hash so that the same file is not loaded twice."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from tablework import folders
from tablework.operators.joins import join_lookup
from tablework.sinks.tables import create_work_table
from tablework.sources.databases import FolderDatabase
from tablework.sources.files import file_digests
from tablework.sources.uploads import by_file_id
from tablework.tasks.files import write_files
from tablework.workspace import stage, work_folder

# Keep folders small: each is listed by a single task, and concurrent writes to one folder block each other.
FILES_PER_FOLDER = 2000


def flag_duplicate_files(files: DataFrame) -> DataFrame:
    """Add `copy_count`, `first_file_id` and `is_repeat` to files with a `file_id`, `upload_time` and `digest`.

    The first file for each digest is the earliest upload (nulls last), with ties broken by lowest id.
    Files with a null digest are never treated as duplicates.
    """
    digest_stats = files.groupBy("digest").agg(
        expr("count(*) AS copy_count"),
        expr(
            "min(struct(upload_time IS NULL, upload_time, file_id)).file_id AS first_file_id"
        ),
    )
    joined = join_lookup(files, digest_stats, "digest", row_id="file_id").fillna(
        1, "copy_count"
    )
    first_file_id = coalesce("first_file_id", "file_id")
    return joined.withColumns(
        {"first_file_id": first_file_id, "is_repeat": first_file_id != col("file_id")}
    )


def duplicate_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and hash all uploads, and store a duplicate-to-original mapping for downstream loads."""
    uploads = FolderDatabase(spark, data_dir)["upload_files"]
    folder = work_folder(spark, "uploads")
    folders.create_folder(spark, folder)
    path_expr = f"concat(pmod(xxhash64(file_id), {1 + uploads.count() // FILES_PER_FOLDER}), '/', file_id)"
    contents = uploads.selectExpr(
        f"{path_expr} AS name", "coalesce(workbook, binary(body)) AS content"
    ).dropna()
    contents.mapInArrow(
        partial(write_files, folders.qualify_path(spark, folder)), "name string"
    ).count()

    digests = by_file_id(file_digests(spark, folder)).withColumnRenamed(
        "file", "file_id"
    )
    files = stage(
        uploads.select("file_id", "file_name", "upload_time").join(
            digests, "file_id", "left"
        )
    )
    flagged = flag_duplicate_files(files).select(
        "file_id", "file_name", "byte_count", "copy_count", "first_file_id", "is_repeat"
    )
    return create_work_table(spark, "upload_copies").replace(flagged)
