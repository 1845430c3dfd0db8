"""Validate uploads before running audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.operators.joins import lookup_join
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.sinks.datasets import write_dataset
from afterdesk.sources.uploads import (
    UNREADABLE_TIMES,
    UploadSource,
    decode_source,
    list_unreadable_times,
    list_unusable,
    require_readable_times,
)

_CONTENT_KEY_COLUMNS = ("kind", "digest")


def validate_export_files(
    spark: SparkSession, source: UploadSource, output_dir: str | None = None
) -> DataFrame:
    """Report whether each upload can be loaded, its row count and whether it is a duplicate.

    Writes the report to ``manifest``, and invalid files with their content and error to
    ``quarantine``.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    results = decode_source(spark, source).verdicts()
    is_valid = F.col("problem").isNull()
    write_dataset(results.where(~is_valid).drop("data_rows"), folder, "quarantine")
    originals = results.groupBy(*_CONTENT_KEY_COLUMNS).agg(
        F.min("file_id").alias("copy_of")
    )
    joined = lookup_join(
        results.drop("content"), originals, _CONTENT_KEY_COLUMNS, match_nulls=False
    )
    flagged = joined.withColumns(
        {"usable": is_valid, "copy_of": F.nullif("copy_of", "file_id")}
    )
    manifest = write_dataset(flagged, folder, "manifest")
    return manifest.select(
        "file_id", "kind", "usable", "data_rows", "copy_of", "problem"
    )


def validate_upload_times(
    spark: SparkSession,
    source: UploadSource,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report the file and row of every timestamp that an audit would silently parse as null.

    All data rows are checked against ``rules.time_layouts``, including rows that no audit uses. The
    job writes the failing rows, the failure count per valid file, and the invalid files. Like the
    file audits, it fails on an unparseable ``changed_at`` or ``auth_at`` if ``rules.strict_times``
    is set.
    """
    folder = scratch.resolve_output_folder(spark, output_dir)
    decoded = decode_source(spark, source)
    failures = decoded.unreadable_times(rules.time_layouts)
    if rules.strict_times:
        require_readable_times(failures)
    list_unusable(decoded.unusable(), folder, "unusable_files")
    failures = list_unreadable_times(failures, folder)
    counts = failures.groupBy("file_id").agg(F.count("*").alias(UNREADABLE_TIMES))
    valid_files = (
        decoded.verdicts().select("file_id", "kind", "file_name", "data_rows").dropna()
    )
    write_dataset(
        valid_files.join(counts, "file_id", "left").fillna(0), folder, "times_per_file"
    )
    return failures.drop("raw_row")
