"""Every job must handle empty input tables, returning either no rows or zero counts."""

import pytest

from afterdesk import jobs
from tests.support.runner import started_jobs

# Jobs that return rows even for empty input: (expected row count, column that must be 0).
FIXED_ROW_COUNTS = {
    "run_all_audits": (10, "finding_rows"),
    "summarize_findings": (10, "finding_rows"),
    "call_threshold_sweep": (24, "finding_rows"),
    "source_column_profile": (15, "total_rows"),
    "sms_count_check": (1, "sms_count"),
    "compare_counts": (1, "sms_count"),
    "block_volume_forecast": (336, "forecast"),
}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    with started_jobs(request, spark, empty_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", jobs.__all__)
def test_job_handles_empty_tables(on_empty_tables, name):
    result = on_empty_tables[name].result()
    expected_row_count, count_column = FIXED_ROW_COUNTS.get(
        name, (0, result.column_names[0])
    )
    assert result[count_column].to_pylist() == [0] * expected_row_count
