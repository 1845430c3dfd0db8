"""Write and read multi-sheet XLSX reports, partitioned by day and written in parallel."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from afterdesk.folders import Folder
from afterdesk.rules import YEAR_FIRST_FORMAT
from afterdesk.sinks.datasets import write_counted
from afterdesk.sinks.xlsx import SHEET_ROWS_SCHEMA, pack_workbooks, unpack_workbooks
from afterdesk.sources.layouts import TIMESTAMP_TYPE
from afterdesk.sources.uploads import cast_cell

logger = logging.getLogger(__name__)

MAX_SHEET_ROWS = 1_048_576
MAX_CELL_CHARACTERS = 32_767

_NULL_DAY_PARTITION = "undated"


def _warn_on_truncated_cells(
    df: DataFrame, text_columns: Sequence[str], folder: Folder, name: str
) -> None:
    oversized_columns = [
        F.when(F.length(column) > MAX_CELL_CHARACTERS, column)
        for column in text_columns
    ]
    flagged_df = df.withColumn(
        "cut_column", F.explode(F.array(*oversized_columns).cast("array<string>"))
    )
    _, count = write_counted(flagged_df.dropna(subset=["cut_column"]), folder, name)
    if count:
        logger.warning(
            "Cut %d texts to fit a cell; %s has them whole", count, (folder / name).path
        )


def write_workbooks(
    df: DataFrame,
    folder: Folder,
    name: str,
    day_column: str,
    sheets: Sequence[str],
    optional_sheets: Sequence[str] = (),
    max_rows: int = MAX_SHEET_ROWS,
) -> None:
    """Overwrite the report ``name`` with workbooks partitioned by day. ``df`` is evaluated twice.

    The ``sheet`` column assigns each row to one of ``sheets``. Every workbook contains all sheets,
    except optional ones that are empty. Timestamps are written as date cells and all other values
    as text, so IDs keep every digit and no value is interpreted as a formula. A sheet holds up to
    ``max_rows`` rows including the header, and a day's remaining rows roll over into additional
    workbooks. Rows with text that exceeds the cell limit are saved untruncated in
    ``<name>_cut_texts``.
    """
    if not 2 <= max_rows <= MAX_SHEET_ROWS:
        raise ValueError(f"a sheet holds 2 to {MAX_SHEET_ROWS} rows")
    column_types = dict(df.drop(day_column, "sheet").dtypes)
    text_columns = [
        column for column, dtype in column_types.items() if dtype != TIMESTAMP_TYPE
    ]
    df = df.withColumns(
        {column: F.col(column).cast("string") for column in text_columns}
    )
    _warn_on_truncated_cells(df, text_columns, folder, f"{name}_cut_texts")
    sheet_options = {"sheets": list(sheets), "optional_sheets": list(optional_sheets)}
    pack_fn = partial(
        pack_workbooks, columns=list(column_types), max_rows=max_rows, **sheet_options
    )
    # Spark has no binary file sink. The text sink writes bytes unchanged, works on any file system
    # and is safe under retries. It appends a line feed, so strip the one each workbook ends with.
    content = F.substring("content", 1, F.length("content") - 1).cast("string")
    sheet_number = F.array_position(
        F.lit(list(sheets)).cast("array<string>"), F.col("sheet")
    )
    report_dir = folder / name
    (
        df.withColumns(
            {
                column: F.substring(column, 1, MAX_CELL_CHARACTERS)
                for column in text_columns
            }
        )
        .withColumn(
            "_book",
            F.coalesce(F.col(day_column).cast("string"), F.lit(_NULL_DAY_PARTITION)),
        )
        .hint("rebalance", "_book")
        .sortWithinPartitions("_book", sheet_number)
        .mapInArrow(pack_fn, "_book string, content binary")
        .select(F.col("_book").alias(day_column), content.alias("content"))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 1)
        .option("partitionOverwriteMode", "static")
        .partitionBy(day_column)
        .text(report_dir.path, compression="none", lineSep="\n")
    )
    for partition_dir in (
        report_dir / child
        for child in report_dir.children()
        if child.startswith(day_column)
    ):
        for number, part_file in enumerate(partition_dir.children(), 1):
            (partition_dir / part_file).move_to(partition_dir / f"{name}-{number}.xlsx")


def read_workbooks(
    folder: Folder, name: str, day_column: str, column_types: Sequence[tuple[str, str]]
) -> DataFrame:
    """Read the day, ``sheet`` and typed columns of a report written by :func:`write_workbooks`."""
    reader = folder.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load((folder / name).path).select("path", "content")
    rows_df = files_df.mapInArrow(
        unpack_workbooks, from_arrow_schema(SHEET_ROWS_SCHEMA)
    )
    day = F.regexp_extract("path", r"=([^/]*)/[^/]*\z", 1).try_cast("date")
    typed_columns = []
    for column, dtype in column_types:
        cell = F.try_element_at("cells", F.lit(column))
        value = (
            cast_cell(cell, TIMESTAMP_TYPE, [YEAR_FIRST_FORMAT])
            if dtype == TIMESTAMP_TYPE
            else cell["text"].cast(dtype)
        )
        typed_columns.append(value.alias(column))
    return rows_df.select(day.alias(day_column), "sheet", *typed_columns)
