"""Download throughput per time slot: request filtering, per-request speeds and aggregates.

Speed is the full object size divided by the response time. This overestimates the speed of range requests;
the ``range_request_speed`` report quantifies the error.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.numbers import transfer_speed
from bucketlens.functions.times import GRAINS, time_slot
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.plans import views
from bucketlens.plans.parsing import parse_downloads, read_downloads
from bucketlens.sources.extract import read_table


@dataclass(frozen=True)
class SpeedFilter:
    """Criteria for the downloads to measure. Small objects are excluded because latency dominates their timing."""

    method: str = "GET"
    statuses: tuple[int, ...] = (200, 206)
    larger_than: int = 100_000

    def has_method(self) -> Column:
        return F.col("method") == self.method

    def has_status(self) -> Column:
        return F.col("respcode").isin(*self.statuses)

    def is_large(self) -> Column:
        return F.col("fsize") > self.larger_than

    def tests(self) -> dict[str, Column]:
        """Return the predicates a measured download must satisfy, keyed by name. Null counts as false."""
        return {
            "method": self.has_method(),
            "status": self.has_status(),
            "size": self.is_large(),
            "duration": F.col("resptime") != 0,
            "datetime": F.col("datetime").isNotNull(),
        }

    def passes(self) -> Column:
        return reduce(operator.and_, self.tests().values())


STANDARD_FILTER = SpeedFilter()


def get_measured_downloads(
    downloads: DataFrame,
    *columns: Column | str,
    speed_filter: SpeedFilter = STANDARD_FILTER,
) -> DataFrame:
    """Select ``columns``, ``fsize`` and the 64-bit ``speed`` from downloads that pass ``speed_filter``."""
    predicates = speed_filter.tests()
    is_large = predicates.pop("size")
    for source_column_predicate in predicates.values():
        downloads = downloads.filter(source_column_predicate)
    speed = transfer_speed(F.col("fsize"), F.col("resptime"))
    return select_with_pushdown_barrier(
        downloads, *columns, "fsize", speed.alias("speed")
    ).filter(is_large)


def get_slot_speeds(
    downloads: DataFrame,
    *columns: Column | str,
    grain: str = "ten_minutes",
    speed_filter: SpeedFilter = STANDARD_FILTER,
) -> DataFrame:
    """Return the output of ``get_measured_downloads`` with each download's time slot as ``datetime``."""
    slot = time_slot(F.col("datetime"), grain).alias("datetime")
    return get_measured_downloads(downloads, slot, *columns, speed_filter=speed_filter)


def select_request_speeds(speeds: DataFrame) -> DataFrame:
    """Project the output of ``get_slot_speeds`` to the published schema: time slot and 32-bit speed."""
    return speeds.select("datetime", F.col("speed").cast("float"))


def aggregate_slot_totals(speeds: DataFrame) -> DataFrame:
    """Aggregate ``get_slot_speeds`` output by time slot into ``speed`` (the sum), ``count`` and ``mean_speed``.

    The mean is the average of per-request speeds, not total bytes over total time. Sums are computed in 64 bits
    and downcast at the end. Partial aggregation limits the shuffle to one row per slot and task.
    """
    return speeds.groupBy("datetime").agg(
        F.sum("speed").cast("float").alias("speed"),
        F.count("*").alias("count"),
        F.avg("speed").cast("float").alias("mean_speed"),
    )


def publish_throughput(
    downloads: DataFrame,
    *,
    grain: str = "ten_minutes",
    speed_filter: SpeedFilter = STANDARD_FILTER,
) -> DataFrame:
    """Register the three result views for ``downloads`` and return the totals per time slot."""
    speeds = get_slot_speeds(downloads, grain=grain, speed_filter=speed_filter)
    totals = aggregate_slot_totals(speeds)
    views.publish_view(select_request_speeds(speeds), views.REQUEST_SPEEDS)
    # The barrier prevents per-view column pruning, so a query over both views reuses one scan and shuffle.
    sums_and_counts = select_with_pushdown_barrier(totals, "datetime", "speed", "count")
    views.publish_view(sums_and_counts.drop("count"), views.SPEED_SUMS)
    views.publish_view(sums_and_counts.drop("speed"), views.REQUEST_COUNTS)
    return totals


def query_filter_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed downloads that pass the HTTP method filter."""
    return parse_downloads(read_table(spark, data_dir, "download_log")).filter(
        STANDARD_FILTER.has_method()
    )


def query_filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed downloads that pass the status code filter."""
    return parse_downloads(read_table(spark, data_dir, "download_log")).filter(
        STANDARD_FILTER.has_status()
    )


def query_filter_min_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed downloads that pass the object size filter."""
    downloads = select_with_pushdown_barrier(
        parse_downloads(read_table(spark, data_dir, "download_log")), "*"
    )
    return downloads.filter(STANDARD_FILTER.is_large())


def query_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's timestamp string with its time slot at every grain."""
    slots = [time_slot(F.col("datetime"), grain).alias(grain) for grain in GRAINS]
    return read_downloads(spark, data_dir).select("datetime", *slots)


def query_transfer_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed of every download without filtering, or null where it cannot be computed."""
    speed = transfer_speed(F.col("fsize"), F.col("resptime"))
    return read_downloads(spark, data_dir).select(
        "datetime", "fsize", "resptime", speed.alias("speed")
    )


def query_request_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time slot and speed of each measured download and register the result as a temp view."""
    return views.publish_view(
        select_request_speeds(get_slot_speeds(read_downloads(spark, data_dir))),
        views.REQUEST_SPEEDS,
    )


def query_speed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of speeds per time slot."""
    return aggregate_slot_totals(
        get_slot_speeds(read_downloads(spark, data_dir))
    ).select("datetime", "speed")


def query_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of measured downloads per time slot."""
    return aggregate_slot_totals(
        get_slot_speeds(read_downloads(spark, data_dir))
    ).select("datetime", "count")


def query_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed per time slot."""
    return aggregate_slot_totals(
        get_slot_speeds(read_downloads(spark, data_dir))
    ).select("datetime", "mean_speed")
