"""A resumable run of all audits."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterdesk import scratch
from afterdesk.audits.catalog import AUDIT_NAMES, Audit, select_audits
from afterdesk.audits.findings import summarize_findings
from afterdesk.concurrency import run_concurrently
from afterdesk.folders import Folder
from afterdesk.operators.shaping import union_with_label
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.sinks.datasets import write_dataset
from afterdesk.sinks.findings import summary_file_name, write_findings
from afterdesk.sources.tables import file_fingerprint, read_table

logger = logging.getLogger(__name__)


def _settings(spark: SparkSession, data_dir: str, audit: Audit, rules: Rules) -> dict:
    """Return the inputs and rules that determine an audit's findings.

    The result is round-tripped through JSON so it can be compared with the stored settings.
    """
    fingerprint = file_fingerprint(spark, data_dir, audit.tables)
    return json.loads(
        json.dumps(
            {"data_dir": str(data_dir), "files": fingerprint, "rules": asdict(rules)}
        )
    )


def _is_audit_complete(audit: Audit, folder: Folder, settings: dict) -> bool:
    audit_folder = folder / audit.name
    summary_file = summary_file_name(audit.name)
    if not audit_folder.exists():
        return False
    if (
        not (audit_folder / summary_file).exists()
        or audit_folder.read_note(summary_file).get("settings") != settings
    ):
        raise FileExistsError(
            f"{audit_folder.path} is of other inputs or rules; use a new folder"
        )
    logger.info("The %s audit has already finished", audit.name)
    return True


def _publish_audit(
    audit: Audit,
    tables: Mapping[str, DataFrame],
    folder: Folder,
    rules: Rules,
    settings: dict,
) -> None:
    staging = folder / f"_unfinished-{audit.name}-{uuid4().hex}"
    write_findings(
        audit.run(*audit.inputs(tables), rules), staging, audit.name, settings=settings
    )
    staging.move_to(folder / audit.name)


def _count_published_findings(audit: Audit, folder: Folder) -> DataFrame:
    empty_schema_reader = folder.spark.read.schema(StructType())
    paths = {name: (folder / audit.name / name).path for name in audit.findings}
    return summarize_findings(
        {name: empty_schema_reader.parquet(path) for name, path in paths.items()}
    )


def run_all_audits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    audits: Sequence[str] = AUDIT_NAMES,
) -> DataFrame:
    """Run the selected audits, publish their findings, and report which audits have none.

    Each audit is written to a hidden staging folder and then renamed to ``<output_dir>/<audit>``,
    so its findings are published atomically. A rerun on the same folder skips completed audits,
    and raises ``FileExistsError`` if their rules or input files have changed. The summary has one
    row per finding and is also written to ``<output_dir>/summary``.
    """
    selected_audits = select_audits(audits)
    required_tables = {name for audit in selected_audits for name in audit.tables}
    tables = {name: read_table(spark, data_dir, name) for name in required_tables}
    for audit in selected_audits:
        audit.check_inputs(*audit.inputs(tables))

    folder = scratch.resolve_output_folder(spark, output_dir)
    settings = run_concurrently(
        spark, *[partial(_settings, spark, data_dir, a, rules) for a in selected_audits]
    )
    pending_tasks = [
        partial(_publish_audit, audit, tables, folder, rules, audit_settings)
        for audit, audit_settings in zip(selected_audits, settings)
        if not _is_audit_complete(audit, folder, audit_settings)
    ]
    run_concurrently(spark, *pending_tasks)

    counts = {
        audit.name: _count_published_findings(audit, folder)
        for audit in selected_audits
    }
    is_clear = F.max("finding_rows").over(Window.partitionBy("audit")) == 0
    summary = union_with_label(counts, "audit").withColumn("audit_clear", is_clear)
    return write_dataset(summary, folder, "summary")
