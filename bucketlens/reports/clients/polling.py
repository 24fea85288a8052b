"""Detect clients that poll an object at regular intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketlens.functions.times import DAY, MINUTE, floor_to
from bucketlens.operators.running import preceding_maxima
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.requests import (
    client,
    all_non_empty,
    has_client,
    is_full_download,
    select_timed_downloads,
)

_SERIES_KEYS = ["client", "uid", "key"]


def scheduled_polling(
    downloads: DataFrame,
    *,
    min_gaps: int = 4,
    min_period: int = MINUTE,
    jitter_percent: int = 5,
) -> DataFrame:
    """Find clients that poll an object at a fixed period, and count the polls that fetch the full object.

    Requests in the same second count as one poll, and the period is the median gap between polls. At least 75% of
    gaps must be within ``jitter_percent`` of the period. Gaps are pre-aggregated by length: they sum to the series'
    time span, so there are few distinct lengths regardless of request volume.
    """
    polls = (
        select_timed_downloads(
            downloads, client(), "uid", "key", is_full_download().alias("whole")
        )
        .filter(has_client() & all_non_empty("uid", "key"))
        .groupBy(*_SERIES_KEYS, "time")
        .agg(F.bool_or("whole").alias("whole"))
    )
    time = F.col("time")
    gap = F.col("gap")
    period = F.col("period_seconds")
    gap_histogram = (
        preceding_maxima(
            polls, _SERIES_KEYS, floor_to(time, DAY), [time], previous=time
        )
        .groupBy(*_SERIES_KEYS, (time - F.col("previous")).alias("gap"))
        .agg(
            F.count("previous").alias("gaps"),
            F.count_if("whole").alias("full_fetches"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
        )
    )
    series_window = Window.partitionBy(_SERIES_KEYS)
    in_upper_half = F.sum("gaps").over(series_window.orderBy(gap)) * 2 >= F.sum(
        "gaps"
    ).over(series_window)
    is_within_tolerance = F.abs(gap - period) * 100 <= period * jitter_percent
    gap_count = F.col("polls") - 1
    return (
        gap_histogram.withColumn("upper_gap", F.when(in_upper_half, gap))
        .withColumn("period_seconds", F.min("upper_gap").over(series_window))
        .groupBy(*_SERIES_KEYS, period)
        .agg(
            (F.sum("gaps") + 1).alias("polls"),
            F.sum("full_fetches").alias("full_fetches"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum(F.when(is_within_tolerance, F.col("gaps"))).alias("punctual"),
        )
        .filter(
            (gap_count >= min_gaps)
            & (period >= min_period)
            & (F.col("punctual") * 4 >= gap_count * 3)
        )
        .drop("punctual")
    )


def query_scheduled_polling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients that poll an object at a fixed period of at least one minute."""
    return scheduled_polling(read_downloads(spark, data_dir))
