"""Percentiles and histograms of download speed, showing variation that the mean hides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketlens.functions.numbers import floor_power_of_ten
from bucketlens.operators.quantiles import exact_percentiles
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.throughput import get_measured_downloads, get_slot_speeds

PERCENTILES = {"p05": 5, "p50": 50, "p95": 95}

#: Lower bounds of the histogram's speed bins, in bytes per millisecond.
SPEED_CLASSES = (0, 100, 500, 1_000, 5_000, 10_000)


def speed_percentiles(downloads: DataFrame, *, grain: str = "hour") -> DataFrame:
    """Return the exact p05, p50 and p95 speed per time slot. Values are observed speeds, not interpolated."""
    percentiles = exact_percentiles(
        get_slot_speeds(downloads, grain=grain), ["datetime"], "speed", PERCENTILES
    )
    return percentiles.withColumnRenamed("count", "requests")


def approx_speed_quantiles(downloads: DataFrame, *, accuracy: int = 1_000) -> DataFrame:
    """Estimate the p05, p50 and p95 speed per account, with a relative rank error of at most ``1 / accuracy``.

    Runs in a single pass: tasks build small mergeable sketches, and only those are shuffled.
    """
    fractions = [percent / 100 for percent in PERCENTILES.values()]
    return (
        get_measured_downloads(downloads, "uid")
        .groupBy("uid")
        .agg(
            F.count("*").alias("requests"),
            F.percentile_approx("speed", fractions, accuracy).alias("speeds"),
        )
        .select(
            "uid",
            "requests",
            *[F.col("speeds")[i].alias(name) for i, name in enumerate(PERCENTILES)],
        )
    )


def speed_size_histogram(downloads: DataFrame) -> DataFrame:
    """Return the count and share of requests per speed bin within each power-of-ten object size bin."""
    size_bin = floor_power_of_ten(F.col("fsize"))
    speed_bin = F.greatest(
        *[F.when(F.col("speed") >= bound, bound) for bound in SPEED_CLASSES]
    ).cast("long")
    return (
        get_measured_downloads(downloads.filter(F.col("resptime") > 0))
        .groupBy(size_bin.alias("size_from"), speed_bin.alias("speed_from"))
        .agg(F.count("*").alias("requests"))
        .withColumn(
            "share",
            F.col("requests") / F.sum("requests").over(Window.partitionBy("size_from")),
        )
    )


def query_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 5th, 50th and 95th percentiles of speed per hour."""
    return speed_percentiles(read_downloads(spark, data_dir))


def query_approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of speed per account."""
    return approx_speed_quantiles(read_downloads(spark, data_dir))


def query_speed_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a speed histogram for each order of magnitude of object size."""
    return speed_size_histogram(read_downloads(spark, data_dir))
