"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from afterdesk.folders import Folder
from afterdesk.sinks.datasets import write_counted, write_dataset

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_NAME = f"afterdesk-{uuid4().hex}"


def get_run_folder(spark: SparkSession) -> Folder:
    """Return the per-process root folder for intermediate results."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="afterdesk-"))
        shared_dir = sc.getCheckpointDir()
    return Folder(spark, shared_dir) / _RUN_NAME


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a uniquely named subfolder of :func:`get_run_folder`."""
    return get_run_folder(spark) / uuid4().hex


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return ``output_dir`` as a folder, or a new scratch folder if it is not set."""
    return Folder(spark, str(output_dir)) if output_dir else new_scratch_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so join planning uses its actual size."""
    return write_dataset(df, new_scratch_folder(df.sparkSession), "rows")


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, computed in the same pass."""
    return write_counted(df, new_scratch_folder(df.sparkSession), "rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, preserving its partitioning and the order within each partition."""
    spark = df.sparkSession
    folder = get_run_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder.path)
    return df.checkpoint()


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folder, invalidating any DataFrames that read from it."""
    folder = get_run_folder(spark)
    folder.file_system().delete(folder.hadoop_path(), True)
