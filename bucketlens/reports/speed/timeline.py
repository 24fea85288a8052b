"""Download speed over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketlens.functions.times import (
    DAY,
    GRAINS,
    HOUR,
    TEN_MINUTES,
    floor_to,
    time_slot,
)
from bucketlens.operators.quantiles import exact_percentiles
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.throughput import get_measured_downloads, get_slot_speeds
from bucketlens.sources.hours import get_archive_span
from bucketlens.sources.scratch import materialize


def throughput_by_grain(downloads: DataFrame) -> DataFrame:
    """Aggregate requests and speed by day, hour, ten minutes, minute and second for incident drill-down.

    Coarser grains are rolled up from per-second totals, so each request is processed once.
    """
    per_second_totals = (
        get_slot_speeds(downloads, grain="second")
        .groupBy("datetime")
        .agg(F.count("*").alias("requests"), F.sum("speed").alias("speed_sum"))
    )
    slots = [
        F.struct(
            F.lit(grain).alias("grain"),
            time_slot(F.col("datetime"), grain).alias("datetime"),
        )
        for grain in GRAINS
    ]
    return (
        per_second_totals.select(F.inline(F.array(*slots)), "requests", "speed_sum")
        .groupBy("grain", "datetime")
        .agg(F.sum("requests").alias("requests"), F.sum("speed_sum").alias("speed_sum"))
        .withColumn("mean_speed", F.col("speed_sum") / F.col("requests"))
    )


def speed_moving_average(downloads: DataFrame) -> DataFrame:
    """Return the current, trailing-hour and previous-day mean speed for every ten-minute slot in the archive.

    Each slot's totals are exploded to the slots that depend on them, so no task has to hold the whole series.
    """
    span = get_archive_span(downloads, step=TEN_MINUTES)
    in_span = F.col("slot_start").between(span.start, span.stop - 1)
    totals = (
        get_ten_minute_speeds(downloads)
        .filter(in_span)
        .groupBy("slot_start")
        .agg(F.count("*").alias("count"), F.sum("speed").alias("speed_sum"))
    )
    delay = F.col("delay")
    shifted_totals = totals.withColumn(
        "delay", F.explode(F.lit([*range(0, HOUR, TEN_MINUTES), DAY]))
    ).withColumn("slot_start", F.col("slot_start") + delay)

    def mean_speed_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("speed_sum"))) / F.sum(
            F.when(condition, F.col("count"))
        )

    slot_spine = downloads.sparkSession.range(span.start, span.stop, span.step).toDF(
        "slot_start"
    )
    return (
        slot_spine.unionByName(shifted_totals.filter(in_span), allowMissingColumns=True)
        .groupBy("slot_start")
        .agg(
            F.sum(F.when(delay == 0, F.col("count")).otherwise(0)).alias("requests"),
            mean_speed_if(delay == 0).alias("mean_speed"),
            mean_speed_if(delay < HOUR).alias("trailing_mean"),
            mean_speed_if(delay == DAY).alias("day_before_mean"),
        )
    )


def slow_periods(downloads: DataFrame, *, below: float = 0.5) -> DataFrame:
    """Find runs of consecutive ten-minute slots with a median speed under ``below`` times the overall median."""
    return (
        find_slow_slots(get_ten_minute_speeds(downloads), below)
        .groupBy("start_time", "end_time")
        .agg(F.sum("requests").alias("requests"), F.min("median").alias("worst_median"))
    )


def get_ten_minute_speeds(downloads: DataFrame, *columns: Column | str) -> DataFrame:
    """Return measured downloads with a valid timestamp, adding their ten-minute slot start in epoch seconds."""
    slot_start = floor_to(F.col("timestamp"), TEN_MINUTES).alias("slot_start")
    return get_measured_downloads(downloads, slot_start, *columns).filter(
        F.col("slot_start").isNotNull()
    )


def find_slow_slots(speeds: DataFrame, below: float) -> DataFrame:
    """Find slow slots in ``get_ten_minute_speeds`` output, each with its run's ``start_time`` and ``end_time``."""
    speeds = materialize(speeds)
    overall_median = (
        exact_percentiles(speeds, [], "speed", {"median": 50}).select("median").scalar()
    )
    slow_slots = exact_percentiles(
        speeds, ["slot_start"], "speed", {"median": 50}
    ).filter(F.col("median") < overall_median * below)
    # The unpartitioned window is safe because there is at most one row per ten minutes.
    # Gaps and islands: consecutive slots have the same offset from their scaled row number.
    run_id = (
        F.col("slot_start")
        - F.row_number().over(Window.orderBy("slot_start")).cast("long") * TEN_MINUTES
    )
    run_window = Window.partitionBy("lead")
    return slow_slots.withColumn("lead", run_id).select(
        "slot_start",
        F.min("slot_start").over(run_window).alias("start_time"),
        (F.max("slot_start").over(run_window) + TEN_MINUTES).alias("end_time"),
        F.col("count").alias("requests"),
        "median",
    )


def query_throughput_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return download speed at every grain from day to second."""
    return throughput_by_grain(read_downloads(spark, data_dir))


def query_speed_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled speed time series with trailing-hour and previous-day means."""
    return speed_moving_average(read_downloads(spark, data_dir))


def query_slow_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which the median speed fell below half the overall median."""
    return slow_periods(read_downloads(spark, data_dir))
