"""Data quality reports on log file completeness, lateness and integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketlens.functions.digests import row_digest
from bucketlens.functions.numbers import integer_divide
from bucketlens.functions.times import (
    HOUR,
    event_time,
    floor_to,
    partition_start_time,
    utc_date,
    utc_hour,
)
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.plans.parsing import is_restorable
from bucketlens.plans.requests import union_logs
from bucketlens.sources.extract import read_table
from bucketlens.sources.hours import get_archive_span
from bucketlens.sources.scratch import materialize


def archive_hour_coverage(download_log: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Count rows per log for every hour the two archives span, with the previous day's count for that hour."""
    span = get_archive_span(download_log, upload_log)
    hours = download_log.sparkSession.range(span.start, span.stop, HOUR)
    expected_hours = union_logs(
        hours, hours, utc_date(F.col("id")), utc_hour(F.col("id")), F.lit(0)
    )
    same_hour_window = Window.partitionBy("log_name", "hour").orderBy("date")
    return (
        union_logs(download_log, upload_log, "date", "hour", F.lit(1).alias("rows"))
        .union(expected_hours)
        .groupBy("log_name", "date", "hour")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("missing", F.col("row_count") == 0)
        .withColumn("day_before_count", F.lag("row_count").over(same_hour_window))
    )


def late_arrival_profile(download_log: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Return the distribution of the lag, in hours, between event time and partition time.

    This shows how long a report must wait for late-arriving data.
    """
    lag = integer_divide(
        partition_start_time() - floor_to(event_time(F.col("timestamp")), HOUR), HOUR
    )
    log_window = Window.partitionBy("log_name")
    cumulative_count = F.sum("row_count").over(log_window.orderBy("lag_hours"))
    return (
        select_with_pushdown_barrier(
            union_logs(download_log, upload_log, lag.alias("lag_hours")),
            "log_name",
            "lag_hours",
        )
        .filter(F.col("lag_hours").isNotNull())
        .groupBy("log_name", "lag_hours")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "cumulative_share", cumulative_count / F.sum("row_count").over(log_window)
        )
    )


def dump_file_audit(dump_lines: DataFrame) -> DataFrame:
    """Count restorable, blank and malformed lines per dump file, plus duplicates within and across files.

    Cross-file duplicates are a file's distinct lines minus the lines unique to that file. This uses two
    aggregations instead of a join on lines, so a line that appears in every file does not become a hot key.
    """
    record_digest = F.when(is_restorable(), row_digest("value")).alias("record")
    line_counts = materialize(
        dump_lines.groupBy("file_name", record_digest).agg(
            F.count("*").alias("copies"),
            F.count_if(F.trim("value") == "").alias("blanks"),
        )
    )
    file_stats = line_counts.groupBy("file_name").agg(
        F.sum("copies").alias("lines"),
        F.sum(F.when(F.col("record").isNotNull(), F.col("copies")).otherwise(0)).alias(
            "restored"
        ),
        F.sum("blanks").alias("blank"),
        F.count("record").alias("records"),
    )
    exclusive_counts = (
        line_counts.filter(F.col("record").isNotNull())
        .groupBy("record")
        .agg(F.count("*").alias("files"), F.min("file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count_if(F.col("files") == 1).alias("only_here"))
    )
    return file_stats.join(exclusive_counts, "file_name", "left").select(
        "file_name",
        "lines",
        "restored",
        "blank",
        (F.col("lines") - F.col("restored") - F.col("blank")).alias("malformed"),
        (F.col("restored") - F.col("records")).alias("repeated"),
        (F.col("records") - F.zeroifnull("only_here")).alias("also_elsewhere"),
    )


def query_archive_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per archive hour for both logs, including missing hours."""
    download_log = read_table(spark, data_dir, "download_log")
    return archive_hour_coverage(
        download_log, read_table(spark, data_dir, "upload_log")
    )


def query_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival lag, in hours, for both logs."""
    download_log = read_table(spark, data_dir, "download_log")
    return late_arrival_profile(download_log, read_table(spark, data_dir, "upload_log"))


def query_dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, malformed and duplicate line counts per dump file."""
    return dump_file_audit(read_table(spark, data_dir, "download_dump"))
