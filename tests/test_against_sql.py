"""Test that every job with a SQL spec returns the same schema and rows as that spec."""

import pytest

from afterdesk import jobs
from afterdesk.sql_specs import has_spec, build_spec_query
from tests.support.runner import started_jobs
from tests.support.tables import assert_same_rows, query

JOBS_WITH_SQL_SPEC = [name for name in jobs.__all__ if has_spec(name)]


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    with started_jobs(request, spark, sample_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_odd_rows(request, crowded_spark, odd_dir):
    with started_jobs(request, crowded_spark, odd_dir) as futures:
        yield futures


def assert_matches_sql_spec(actual, data_dir, name):
    expected = query(data_dir, build_spec_query(name))
    assert expected.num_rows > 0
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_sample_exports(on_sample, sample_dir, name):
    assert_matches_sql_spec(on_sample[name].result(), sample_dir, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_edge_case_exports_with_hot_key_splitting(on_odd_rows, odd_dir, name):
    assert_matches_sql_spec(on_odd_rows[name].result(), odd_dir, name)
