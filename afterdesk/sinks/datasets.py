"""Read and write Parquet datasets, either unpartitioned or partitioned by day."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterdesk.folders import Folder


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet with an explicit schema. Empty ``paths`` optimize to an empty relation."""
    df = spark.read.schema(schema).parquet(*paths)
    return df if paths else df.where(F.lit(False))


def read_dataset(folder: Folder, name: str, schema: StructType | str) -> DataFrame:
    """Read a dataset with an explicit schema, returning an empty DataFrame if it does not exist."""
    dataset = folder / name
    return read_parquet(
        folder.spark, [dataset.path] if dataset.exists() else [], schema
    )


def write_dataset(rows: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Overwrite the dataset ``name`` with ``rows`` and return a DataFrame that reads it back."""
    path = (folder / name).path
    rows.write.mode("overwrite").parquet(path)
    return read_parquet(folder.spark, [path], rows.schema)


def write_counted(rows: DataFrame, folder: Folder, name: str) -> tuple[DataFrame, int]:
    """Like :func:`write_dataset`, but also return the row count observed during the write."""
    observation = Observation()
    written_df = write_dataset(
        rows.observe(observation, F.count("*").alias("rows")), folder, name
    )
    return written_df, observation.get["rows"]


def overwrite_day_partitions(
    rows: DataFrame,
    folder: Folder,
    name: str,
    day_column: str,
    emptied: Collection[date] = (),
) -> None:
    """Overwrite the day partitions present in ``rows`` and leave the others untouched.

    Dynamic partition overwrite only replaces partitions that receive rows, so days to be cleared
    must be listed in ``emptied``. Rebalancing writes a small partition as one file and splits a
    large one across several.
    """
    dataset = folder / name
    existing_partitions = set(dataset.children())
    (
        rows.hint("rebalance", day_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .parquet(dataset.path)
    )
    for partition in sorted(
        existing_partitions & {f"{day_column}={day}" for day in emptied}
    ):
        write_dataset(rows.drop(day_column).where(F.lit(False)), dataset, partition)
