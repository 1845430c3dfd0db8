"""Spark session configuration."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Static configs, which can only be set before the session starts.
STARTUP_SETTINGS = {
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Incremental jobs rerun the same plans every batch and overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"

QUERY_DEFAULTS = {
    # Joins rely on adaptive query execution (AQE) to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates from compressed files can be far too low, so keep the static threshold small.
    # AQE broadcasts larger join sides based on runtime statistics.
    _BROADCAST_THRESHOLD_SETTING: "1MB",
    _AQE_BROADCAST_THRESHOLD_SETTING: "10MB",
    # Streaming state grows with the number of phone numbers, so it must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``QUERY_DEFAULTS`` without overriding explicit settings, and return the session."""
    unset_keys = [key for key in QUERY_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        # If the user set a broadcast threshold, let AQE fall back to it instead of our default.
        if (
            key != _AQE_BROADCAST_THRESHOLD_SETTING
            or _BROADCAST_THRESHOLD_SETTING in unset_keys
        ):
            spark.conf.set(key, QUERY_DEFAULTS[key])
    return spark


def new_session_with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a job-scoped session with the config of ``spark`` and ``defaults`` for unset keys."""
    new_session = spark.newSession()
    for key, value in {**defaults, **spark.conf.getAll}.items():
        # Static configs cannot be set at runtime, and the new session already shares them.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("afterdesk")
        .config(map=merged_settings)
        .getOrCreate()
    )
    return apply_defaults(spark)
