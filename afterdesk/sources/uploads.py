"""Load uploaded CSV and XLSX exports into typed tables, processing files in parallel.

An *uploads* DataFrame has one row per file: ``file_id``, ``kind``, ``file_name`` and ``content``.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from afterdesk import scratch
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.functions.identifiers import parse_digits
from afterdesk.functions.times import (
    timestamp_ntz_literal,
    parse_timestamp_lenient,
    seconds_between,
)
from afterdesk.operators.shaping import union_exports
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import COLUMN_TYPES, UPLOADS, require_columns
from afterdesk.session import apply_defaults
from afterdesk.sinks.datasets import write_counted, write_dataset
from afterdesk.sources import layouts as layouts_module
from afterdesk.sources.decoding import (
    DECODED_SCHEMA,
    EMPTY_FILE_MESSAGE,
    decode_batches,
)
from afterdesk.sources.layouts import LAYOUTS, TIMESTAMP_TYPE, Layout
from afterdesk.sources.tables import read_table

logger = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(layouts_module)

# A folder containing the uploads table, or a mapping from kind to files, folders or globs.
UploadSource = str | Mapping[str, str | Sequence[str]]

UPLOAD_COLUMNS = ("file_id", "kind", "file_name", "content")

EXTRA_COLUMNS = "further_columns"
UNREADABLE_TIMES = "unreadable_times"

# A task loads an entire file into memory, so files over this limit are reported as unusable.
MAX_FILE_BYTES_SETTING = "spark.afterdesk.maxUploadBytes"
DEFAULT_MAX_FILE_BYTES = 2**30

_SPREADSHEET_EPOCH = "1899-12-30"
_CRITICAL_TIME_COLUMNS = ("changed_at", "auth_at")
_NAMED_CELLS_TYPE = (
    "array<struct<column_name string, cell struct<text string, is_number boolean>>>"
)


class TimestampParseError(ValueError):
    """Raised in strict mode when an audit-critical timestamp cannot be parsed."""


def cast_cell(cell: Column, data_type: str, time_formats: Sequence[str]) -> Column:
    """Cast a decoded cell to a Spark type, returning null if the cast fails."""
    text, is_number = cell["text"], cell["is_number"]
    if data_type == TIMESTAMP_TYPE:
        epoch = timestamp_ntz_literal(_SPREADSHEET_EPOCH)
        seconds = F.round(text.try_cast("double") * 86_400)
        in_range = seconds.between(
            seconds_between(epoch, timestamp_ntz_literal("0001-01-01")),
            seconds_between(epoch, timestamp_ntz_literal("9999-12-31 23:59:59")),
        )
        serial_ts = F.when(
            in_range, epoch + F.expr("INTERVAL 1 SECOND") * seconds.cast("bigint")
        )
        return F.when(is_number, serial_ts).otherwise(
            parse_timestamp_lenient(text, time_formats)
        )
    if data_type.startswith("decimal"):
        return text.try_cast(data_type)
    number = F.when(is_number, text.try_cast("decimal(38,18)"))
    integer = F.when(number % 1 == 0, number.cast("decimal(38,0)"))
    if data_type == "string":
        return F.coalesce(integer.cast("string"), text)
    return F.coalesce(integer.try_cast(data_type), parse_digits(text, data_type))


def _parse_extra_columns() -> Column:
    def parse_cell(extra_cell: Column) -> Column:
        value = cast_cell(extra_cell["cell"], "string", ())
        return extra_cell.withField("value", value).dropFields("cell")

    return F.transform("further_cells", parse_cell)


def _extra_columns_to_map(extra_columns: Column) -> Column:
    """Convert non-null extra columns to a map, suffixing duplicate headers with a column number."""

    def to_map_entry(column: Column, index: Column) -> Column:
        is_first = (
            F.array_position(extra_columns["header"], column["header"]) == index + 1
        )
        suffixed_header = F.format_string(
            "%s (column %d)", column["header"], column["column_no"]
        )
        key = F.when(is_first, column["header"]).otherwise(suffixed_header)
        return F.struct(key, column["value"].alias("value"))

    return F.map_from_entries(
        F.filter(
            F.transform(extra_columns, to_map_entry), lambda e: e["value"].isNotNull()
        )
    )


@dataclass(frozen=True)
class DecodedUploads:
    """The decoded data rows of a set of uploads, plus one status record per file."""

    records: DataFrame
    layouts: Mapping[str, Layout]

    def verdicts(self) -> DataFrame:
        """Return each file's ``digest``, plus ``data_rows`` or ``problem`` and ``content``."""
        return self.records.where(F.col("row_no").isNull()).drop(
            "row_no", "cells", "further_cells"
        )

    def unusable(self) -> DataFrame:
        """Return the files that failed to load, with the error message in ``problem``."""
        failed_files = self.verdicts().where(F.col("problem").isNotNull())
        return failed_files.select("file_id", "kind", "file_name", "problem")

    def rows(
        self, kind: str, time_formats: Sequence[str] = DEFAULT_RULES.time_layouts
    ) -> DataFrame:
        """Return the typed data rows of one kind, identified by ``file_id`` and ``row_no``.

        ``EXTRA_COLUMNS`` holds the ``column_no``, ``header`` and ``value`` of each column that an
        office added to the layout.
        """
        layout = self.layouts[kind]
        typed_columns = [
            cast_cell(F.get("cells", index), field.type, time_formats).alias(field.name)
            for index, field in enumerate(layout.fields)
            if field.kept
        ]
        typed_df = self._data(kind).select(
            "file_id",
            "row_no",
            *typed_columns,
            _parse_extra_columns().alias(EXTRA_COLUMNS),
        )
        if layout.keeps_other_columns:
            return typed_df.withColumn(
                "other_columns", _extra_columns_to_map(F.col(EXTRA_COLUMNS))
            )
        return typed_df

    def unreadable_times(self, time_formats: Sequence[str]) -> DataFrame:
        """Return each timestamp value that fails to parse, with its location and raw row."""

        def explode_time_cells(kind: str) -> DataFrame:
            cells = [
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.get("cells", i).alias("cell"),
                )
                for i, field in enumerate(self.layouts[kind].fields)
                if field.type == TIMESTAMP_TYPE
            ]
            return self._data(kind).select(
                "*", F.inline(F.array(*cells).cast(_NAMED_CELLS_TYPE))
            )

        cell = F.col("cell")
        return (
            union_exports(map(explode_time_cells, self.layouts))
            .where(
                cell.isNotNull()
                & cast_cell(cell, TIMESTAMP_TYPE, time_formats).isNull()
            )
            .withColumns({"raw_text": cell["text"], "raw_row": F.col("cells.text")})
            .select(
                "file_id",
                "row_no",
                "column_name",
                "kind",
                "file_name",
                "raw_text",
                "raw_row",
            )
        )

    def _data(self, kind: str) -> DataFrame:
        return self.records.where((F.col("kind") == kind) & F.col("row_no").isNotNull())


def _decode(uploads: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    files = uploads.select(
        *[name for name in uploads.columns if name in COLUMN_TYPES[UPLOADS]]
    )
    schema = from_arrow_schema(DECODED_SCHEMA, prefer_timestamp_ntz=True)
    return files.mapInArrow(partial(decode_batches, layouts=dict(layouts)), schema)


def decode_uploads(
    uploads: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DecodedUploads:
    """Decode each upload once, using the layout for its kind. Corrupt files never fail the job.

    Input with fewer partitions than cores is repartitioned first, since decoding costs far more
    per byte than reading.
    """
    num_cores = uploads.sparkSession.sparkContext.defaultParallelism
    if uploads.rdd.getNumPartitions() < num_cores:
        uploads = uploads.repartition(num_cores, "file_id")
    return DecodedUploads(scratch.materialize(_decode(uploads, layouts)), layouts)


def decode_files(
    spark: SparkSession,
    paths: Mapping[str, str | Sequence[str]],
    layouts: Mapping[str, Layout],
) -> DataFrame:
    """Decode the given files in the tasks that read them, so their raw bytes are not shuffled.

    File IDs are assigned by kind and path, so they do not depend on the order of ``paths``.
    """

    def normalize_uri(uri: Column) -> Column:
        return F.regexp_replace(uri, r"\A(\w+):/+", "$1:/").alias("location")

    apply_defaults(spark)
    max_bytes = int(spark.conf.get(MAX_FILE_BYTES_SETTING, str(DEFAULT_MAX_FILE_BYTES)))
    dfs, next_id = [], 1
    for kind in sorted(paths):
        inputs = [paths[kind]] if isinstance(paths[kind], str) else list(paths[kind])
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(inputs)
        )
        uris = sorted(files.inputFiles())
        manifest_data = {
            "file_id": pa.array(range(next_id, next_id + len(uris)), pa.int64()),
            "file_name": pa.array(map(unquote, uris), pa.string()),
            "uri": pa.array(uris, pa.string()),
        }
        next_id += len(uris)
        manifest = spark.createDataFrame(pa.table(manifest_data))
        manifest = manifest.select("file_id", "file_name", normalize_uri(F.col("uri")))
        files = files.select(
            normalize_uri(F.col("_metadata.file_path")), "length", "content"
        )
        readable_files = files.where(F.col("length") <= max_bytes).withColumns(
            {"file_id": F.lit(0), "kind": F.lit(kind), "file_name": F.col("location")}
        )
        records = _decode(readable_files, layouts).withColumnRenamed(
            "file_name", "location"
        )
        # The scan skips zero-byte files, but they must still be reported as unusable.
        error = F.when(F.col("length").isNull(), EMPTY_FILE_MESSAGE).when(
            F.col("length") > max_bytes, f"the file has more than {max_bytes} bytes"
        )
        file_errors = manifest.join(files.drop("content"), "location", "left").select(
            "file_id", "file_name", F.lit(kind).alias("kind"), error.alias("problem")
        )
        dfs += [
            records.drop("file_id").join(manifest, "location"),
            file_errors.dropna(),
        ]
    return union_exports(dfs).drop("location")


def decode_source(
    spark: SparkSession,
    source: UploadSource,
    kinds: Sequence[str] | None = None,
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DecodedUploads:
    """Decode the uploads of the given kinds, or all uploads by default."""
    layouts = {kind: layouts[kind] for kind in kinds or layouts}
    kind_filter = F.col("kind").isin(*kinds) if kinds else F.lit(True)
    if isinstance(source, Mapping):
        records = decode_files(spark, source, layouts).where(kind_filter)
        return DecodedUploads(scratch.materialize(records), layouts)
    uploads = read_table(spark, source, UPLOADS)
    require_columns(uploads, UPLOADS, UPLOAD_COLUMNS)
    return decode_uploads(uploads.where(kind_filter), layouts)


def read_export_files(
    spark: SparkSession, paths: str | Sequence[str], layout: Layout
) -> DataFrame:
    """Read CSV files or workbooks with the given layout. Unusable files are logged and skipped."""
    decoded = decode_source(
        spark, {layout.table: paths}, layouts={layout.table: layout}
    )
    list_unusable(
        decoded.unusable(), scratch.new_scratch_folder(spark), "unusable_files"
    )
    return decoded.rows(layout.table).drop(EXTRA_COLUMNS)


def list_unusable(files: DataFrame, folder: Folder, name: str) -> None:
    """Write the list of unusable files and log a warning if there are any."""
    _, count = write_counted(files, folder, name)
    if count:
        logger.warning(
            "Skipped %d unusable files, listed in %s", count, (folder / name).path
        )


def list_unreadable_times(failures: DataFrame, folder: Folder) -> DataFrame:
    """Write the timestamp parse failures, report their count and return the written rows."""
    written_df, count = write_counted(failures, folder, UNREADABLE_TIMES)
    folder.write_note(f"{UNREADABLE_TIMES}.json", {UNREADABLE_TIMES: count})
    if count:
        logger.warning(
            "%d times are unreadable, see %s", count, (folder / UNREADABLE_TIMES).path
        )
    return written_df


def require_readable_times(failures: DataFrame) -> None:
    """Raise on the first unparseable audit-critical timestamp, reporting its file and row."""
    critical_failures = failures.where(
        F.col("column_name").isin(*_CRITICAL_TIME_COLUMNS)
    )
    if first := critical_failures.orderBy("file_id", "row_no").first():
        location = f"{first.file_name} (file {first.file_id}), row {first.row_no}"
        raise TimestampParseError(
            f"unreadable {first.column_name} in {location}: {first.raw_text!r}"
        )


def load_uploads(
    source: UploadSource,
    kinds: Sequence[str] | None,
    folder: Folder,
    rules: Rules = DEFAULT_RULES,
) -> list[DataFrame]:
    """Write a typed table and a list of unusable files for each given kind, or for all kinds.

    Returns the typed tables. Each file is read once, and timestamp parse failures are also written.
    With ``strict_times``, a failure in an audit-critical column aborts the job before any output
    is written.
    """
    decoded = decode_source(folder.spark, source, kinds)
    failures = decoded.unreadable_times(rules.time_layouts)
    if rules.strict_times:
        require_readable_times(failures)
    table_writes = [
        partial(
            write_dataset, decoded.rows(kind, rules.time_layouts), folder, layout.table
        )
        for kind, layout in decoded.layouts.items()
    ]
    kind_filters = {kind: F.col("kind") == kind for kind in decoded.layouts}
    if not kinds:
        kind_filters["other"] = ~F.col("kind").isin(*decoded.layouts)
    error_writes = [
        partial(
            list_unusable,
            decoded.unusable().where(condition),
            folder,
            f"unusable_{name}_files",
        )
        for name, condition in kind_filters.items()
    ]
    error_writes.append(partial(list_unreadable_times, failures, folder))
    return run_concurrently(folder.spark, *table_writes, *error_writes)[
        : len(table_writes)
    ]
