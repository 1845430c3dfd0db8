"""Helpers for exercising large-data code paths on small inputs and collecting stage metrics."""

from collections.abc import Callable
from contextlib import suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import UnknownException
from pyspark.sql import SparkSession

from afterdesk.operators.running import HOT_KEY_ROWS_SETTING

SKEW_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "10",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # The edge-case exports span this time zone's spring-forward DST transition.
    "spark.sql.session.timeZone": "America/New_York",
}


def create_skew_session(spark: SparkSession) -> SparkSession:
    """Create a new session with a ten-row hot key threshold and auto-broadcast joins disabled."""
    session = spark.newSession()
    for name, value in SKEW_SETTINGS.items():
        session.conf.set(name, value)
    return session


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics for every stage of the jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long-running sessions evict skipped stages immediately. They did no work, so ignore them.
        with suppress(Py4JJavaError, UnknownException):
            stages.append(status_store.lastStageAttempt(stage_id))
    return stages


def sum_stage_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Sum a stage metric, such as ``inputRecords``, over the jobs that ``action`` triggers."""
    return sum(
        getattr(stage, metric)() for stage in collect_stage_metrics(spark, action)
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count rows read during ``action``, including by streams, which use their own job groups."""
    jvm_sc = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    rows_read = 0
    action()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_sc.dagScheduler().nextStageId()):
        with suppress(Py4JJavaError, UnknownException):
            rows_read += jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
    return rows_read
