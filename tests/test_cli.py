"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from afterdesk import jobs
from afterdesk.cli import main
from afterdesk.schemas import BLOCKS
from tests.support.files import build_export_file
from tests.support.tables import (
    build_arrow_table,
    at,
    collect_sorted_tuples,
    write_tables,
)

SLOW_BLOCK_ROW = {
    "operation_id": "slow",
    "blocked_at": at("10:00"),
    "handled_at": at("10:20"),
}


def test_list_prints_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == jobs.__all__
    assert all(line.endswith(".") for line in lines)


def test_run_writes_report_with_rule_overrides(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", blocked_operations=[SLOW_BLOCK_ROW])
    path_args = ["--data", data_dir, "--output", str(tmp_path / "out")]
    main(["run", "sla_breaches", *path_args, "--rule", "sla_minutes=15", "--csv"])
    written_df = spark.read.parquet(str(tmp_path / "out" / "sla_breaches"))
    assert collect_sorted_tuples(written_df, "operation_id") == [("slow",)]
    (csv_path,) = (tmp_path / "out" / "sla_breaches_csv").glob("*.csv")
    assert csv_path.read_text().splitlines()[1].startswith("slow,")


def test_run_accepts_input_files(spark, tmp_path, capsys):
    (tmp_path / "sms.csv").write_bytes(build_export_file("sms", [{"text": "Привет"}]))
    main(["run", "ingest_sms_csv", "--files", f"sms={tmp_path / 'sms.csv'}"])
    assert "Привет" in capsys.readouterr().out


def test_watch_processes_existing_inbox_files(spark, tmp_path, capsys):
    (tmp_path / BLOCKS).mkdir()
    pq.write_table(
        build_arrow_table(BLOCKS, [SLOW_BLOCK_ROW]),
        tmp_path / BLOCKS / "export.parquet",
    )
    path_args = ["--inbox", str(tmp_path), "--output", str(tmp_path / "out")]
    main(["watch", "sla_alerts", *path_args, "--rule", "sla_minutes=15"])
    assert "slow" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["audit_sms", "--data", "x", "--rule", "speed=1"], "no setting 'speed'"),
        (["audit_sms", "--data", "x", "--option", "speed"], "expected NAME=VALUE"),
        (["audit_sms", "--files", "sms=x"], "name them with --data"),
        (
            ["handling_backlog", "--data", "x", "--rule", "key_width=1"],
            "does not depend",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err
