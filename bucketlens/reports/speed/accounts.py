"""Per-account download speed reports for investigating customer complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketlens.operators.lookup import lookup_join
from bucketlens.plans.parsing import read_downloads, restore_downloads
from bucketlens.plans.requests import all_non_empty
from bucketlens.plans.throughput import get_measured_downloads, get_slot_speeds
from bucketlens.sources.extract import read_table
from bucketlens.sources.scratch import materialize


def account_throughput(
    downloads: DataFrame, *, grain: str = "ten_minutes"
) -> DataFrame:
    """Return the mean speed per account and time slot, with the service-wide mean for that slot."""
    account_speeds = materialize(
        get_slot_speeds(downloads, "uid", grain=grain)
        .groupBy("uid", "datetime")
        .agg(F.count("*").alias("requests"), F.sum("speed").alias("speed_sum"))
        .withColumn("mean_speed", F.col("speed_sum") / F.col("requests"))
    )
    service_speeds = account_speeds.groupBy("datetime").agg(
        (F.sum("speed_sum") / F.sum("requests")).alias("service_mean")
    )
    return lookup_join(account_speeds, service_speeds, ["datetime"]).select(
        *account_speeds.columns, "service_mean"
    )


def slowest_downloads(downloads: DataFrame, *, limit: int = 10) -> DataFrame:
    """Return the ``limit`` slowest measured downloads for each account.

    Spark applies the limit in each task before the shuffle, so even a very large account shuffles few rows.
    """
    detail_columns = ["datetime", "host", "key", "x_forward_ip"]
    rank_window = Window.partitionBy("uid").orderBy("speed", *detail_columns, "fsize")
    return (
        get_measured_downloads(
            downloads.filter(F.col("resptime") > 0), "uid", *detail_columns, "resptime"
        )
        .filter(all_non_empty("uid"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
        .select("uid", "position", "speed", *detail_columns, "fsize", "resptime")
    )


def speed_vs_saved_dump(downloads: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Return the saved and current mean speeds, and their ratio, for each account in a saved dump."""
    saved_speeds = _mean_speed_by_account(restore_downloads(dump_lines), "saved")
    return (
        saved_speeds.join(_mean_speed_by_account(downloads, "current"), "uid", "left")
        .fillna({"current_requests": 0})
        .withColumn("speed_ratio", F.try_divide("current_mean", "saved_mean"))
    )


def _mean_speed_by_account(downloads: DataFrame, prefix: str) -> DataFrame:
    return (
        get_measured_downloads(downloads, "uid")
        .filter(all_non_empty("uid"))
        .groupBy("uid")
        .agg(
            F.count("*").alias(f"{prefix}_requests"),
            F.avg("speed").alias(f"{prefix}_mean"),
        )
    )


def query_account_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed per account and ten-minute slot, with the service-wide mean."""
    return account_throughput(read_downloads(spark, data_dir))


def query_slowest_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest measured downloads for each account."""
    return slowest_downloads(read_downloads(spark, data_dir))


def query_speed_vs_saved_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean speed between the saved dump and the archive for each account in the dump."""
    return speed_vs_saved_dump(
        read_downloads(spark, data_dir), read_table(spark, data_dir, "download_dump")
    )
