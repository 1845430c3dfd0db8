"""Load each kind of upload into a typed table.

``source`` is either a folder containing the uploads table or a mapping from upload kind to files or
folders. Each job writes the table, including the ``further_columns`` added by offices, plus reports
of skipped files and unparseable timestamps. Values are cast but not cleaned or deduplicated, and
``file_id`` and ``row_no`` preserve the source order.
"""

from pyspark.sql import DataFrame, SparkSession

from afterdesk import scratch
from afterdesk.sources.uploads import EXTRA_COLUMNS, UploadSource, load_uploads


def _ingest(
    spark: SparkSession, source: UploadSource, output_dir: str | None, kind: str
) -> DataFrame:
    folder = scratch.resolve_output_folder(spark, output_dir)
    (table,) = load_uploads(source, [kind], folder)
    return table.drop(EXTRA_COLUMNS)


def ingest_status_csv(
    spark: SparkSession, source: UploadSource, output_dir: str | None = None
) -> DataFrame:
    """Load the card processor's status logs from semicolon-separated Windows-1251 files."""
    return _ingest(spark, source, output_dir, "status")


def ingest_sms_csv(
    spark: SparkSession, source: UploadSource, output_dir: str | None = None
) -> DataFrame:
    """Load SMS gateway CSVs, mapping columns by each file's header; phones remain strings."""
    return _ingest(spark, source, output_dir, "sms")


def ingest_case_workbooks(
    spark: SparkSession, source: UploadSource, output_dir: str | None = None
) -> DataFrame:
    """Load CRM workbooks, which have a title row and duplicate date and user headers."""
    return _ingest(spark, source, output_dir, "case")


def ingest_block_workbooks(
    spark: SparkSession, source: UploadSource, output_dir: str | None = None
) -> DataFrame:
    """Load workbooks of blocked payments, whose schema varies by office.

    The output table also stores each row's unrecognized columns in the ``other_columns`` map.
    """
    return _ingest(spark, source, output_dir, "block").drop("other_columns")


def ingest_call_workbooks(
    spark: SparkSession, source: UploadSource, output_dir: str | None = None
) -> DataFrame:
    """Load telephony reports by column position, skipping their title and totals rows."""
    return _ingest(spark, source, output_dir, "call")
