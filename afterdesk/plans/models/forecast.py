"""Forecast the desk's hourly workload."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.functions.times import (
    minutes_interval,
    timestamp_ntz_literal,
    seconds_between,
)
from afterdesk.plans.desk.handling import operation_arrivals
from afterdesk.plans.models.classifier import DEFAULT_CUTOFF, METRICS_FILE
from afterdesk.schemas import BLOCKS
from afterdesk.sinks.datasets import write_dataset
from afterdesk.sources.tables import read_table

logger = logging.getLogger(__name__)

_HOUR = timedelta(hours=1)


def _build_weekly_profile(history: DataFrame, overall_mean: float) -> DataFrame:
    """Estimate arrivals per hour of the week as the weekday mean times an hour-of-day factor.

    With only a few weeks of history, these 31 parameters are far more stable than 168 hourly means.
    """
    totals = history.groupBy("weekday", "hour").agg(
        F.sum("actual").alias("arrivals"), F.count("*").alias("hours")
    )
    weekday_mean, hour_mean = (
        F.sum("arrivals").over(window) / F.sum("hours").over(window)
        for window in (Window.partitionBy("weekday"), Window.partitionBy("hour"))
    )
    expected = F.try_divide(weekday_mean * hour_mean, F.lit(overall_mean))
    return totals.select("weekday", "hour", expected.alias("forecast"))


def block_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: datetime | str = DEFAULT_CUTOFF,
    days: int = 14,
) -> DataFrame:
    """Forecast hourly arrivals of blocked operations starting at ``cut_off``, to plan staffing.

    Writes the ``forecast`` with the actual arrivals, and reports its mean squared error alongside
    that of a baseline that always predicts the historical mean.
    """
    offset = F.col("offset")
    start = timestamp_ntz_literal(cut_off)
    hours_from_start = F.floor(
        seconds_between(start, F.col("arrived_at")) / _HOUR.total_seconds()
    )
    hourly = scratch.materialize(
        operation_arrivals(read_table(spark, data_dir, BLOCKS))
        .groupBy(hours_from_start.alias("offset"))
        .agg(F.count("*").alias("actual"))
    )
    first_offset, arrivals = (
        hourly.where(offset < 0).agg(F.min(offset), F.sum("actual")).first()
    )
    overall_mean = arrivals / -first_offset if arrivals else 0.0

    hour_start = start + minutes_interval(offset * 60)
    calendar = (
        spark.range(first_offset or 0, days * 24)
        .toDF("offset")
        .join(hourly, "offset", "left")
        .select(
            offset,
            hour_start.alias("hour_start"),
            F.weekday(hour_start.cast("date")).alias("weekday"),
            F.hour(hour_start).alias("hour"),
            F.coalesce("actual", F.lit(0)).alias("actual"),
        )
    )
    profile = _build_weekly_profile(calendar.where(offset < 0), overall_mean)
    forecast = (
        calendar.where(offset >= 0)
        .join(profile, ["weekday", "hour"], "left")
        .select("hour_start", "actual", "forecast")
        .fillna({"forecast": overall_mean})
    )

    error_metrics = Observation()
    actual = F.col("actual")
    observed = forecast.observe(
        error_metrics,
        F.avg((actual - F.col("forecast")) ** 2).alias("mean_squared_error"),
        F.avg((actual - overall_mean) ** 2).alias("constant_mean_squared_error"),
    )
    folder = scratch.resolve_output_folder(spark, output_dir)
    result = write_dataset(observed, folder, "forecast")
    folder.write_note(METRICS_FILE, error_metrics.get)
    logger.info("Forecast errors: %s", error_metrics.get)
    return result
