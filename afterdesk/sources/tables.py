"""Read the loaded export tables and compute fingerprints for change detection."""

from collections.abc import Iterable, Mapping
from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.folders import Folder
from afterdesk.operators.shaping import union_exports
from afterdesk.rules import Rules
from afterdesk.schemas import COLUMN_TYPES
from afterdesk.session import apply_defaults


def _get_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return (Folder(spark, str(data_dir)) / f"{table}.parquet").path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory.

    Known columns are cast to their declared types; unknown ones pass through. Every job starts
    here, so this also applies the session defaults that the jobs rely on.
    """
    df = apply_defaults(spark).read.parquet(_get_table_path(spark, data_dir, table))
    declared_types = COLUMN_TYPES[table]
    casts = {
        name: F.col(name).cast(declared_types[name])
        for name, dtype in df.dtypes
        if declared_types.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def get_table_size_bytes(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return the total size of a table's files in bytes."""
    location = Folder(spark, _get_table_path(spark, data_dir, table))
    fs = location.file_system()
    statuses = fs.globStatus(location.hadoop_path()) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def file_fingerprint(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> str:
    """Return a fingerprint that changes when any table file is added, removed or rewritten."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        [_get_table_path(spark, data_dir, table) for table in tables]
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{} files, {}".format(*files_df.agg(F.count("*"), digest).first())


def period_fingerprints(
    tables: Mapping[str, DataFrame], period: Column, rules: Rules
) -> dict[date, str]:
    """Return a fingerprint of the rows and the rules for each day or month that has data."""
    hashed_df = union_exports(
        df.select(period.alias("period"), F.hash(F.lit(name), "*").alias("hash"))
        for name, df in tables.items()
    )
    period_stats = (
        hashed_df.groupBy("period").agg(F.count("*"), F.sum("hash")).collect()
    )
    return {
        period_start: sha256(repr((stats, rules)).encode()).hexdigest()
        for period_start, *stats in period_stats
    }
