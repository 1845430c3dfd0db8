"""Run jobs concurrently, since query planning dominates their runtime on small inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from afterdesk import jobs


@contextmanager
def started_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit the job in the ``name`` parameter of each selected test that uses this fixture."""

    def run_job(job_name: str) -> pa.Table:
        return getattr(jobs, job_name)(spark, data_dir).toArrow()

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    try:
        yield {job_name: pool.submit(run_job, job_name) for job_name in job_names}
    finally:
        pool.shutdown(cancel_futures=True)
