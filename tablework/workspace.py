"""Staging of intermediate results on shared storage, where they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tablework.folders import get_fs_and_path
from tablework.session import settings

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablework-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/tablework/{prefix}-{uuid.uuid4().hex[:16]}"


def _write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialise `df` as Parquet in the shared directory and read it back.

    Like a checkpoint, this truncates the lineage. Unlike a checkpoint, it also lets downstream
    queries prune columns and choose join strategies from the actual data size. Upstream shuffle
    files are cleaned up immediately.
    """
    return _write_and_read(df, work_folder(df.sparkSession, "stage"))


def stage_with_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Stage `df` and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    metric_columns = [
        expr(expression).alias(name) for name, expression in metrics.items()
    ]
    return stage(df.observe(observation, *metric_columns)), observation.get


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage `df` and count its rows in the same pass."""
    staged_df, metrics = stage_with_metrics(df, size="count(*)")
    return staged_df, metrics["size"]


class Scratch:
    """Context manager for a temporary staging directory that is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = work_folder(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        fs, path = get_fs_and_path(self._spark, self._folder)
        fs.delete(path, True)

    def stage(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Stage `df` until the context exits. Filters on the `partition_by` column benefit from partition pruning."""
        return _write_and_read(
            df, f"{self._folder}/{uuid.uuid4().hex[:16]}", partition_by
        )
