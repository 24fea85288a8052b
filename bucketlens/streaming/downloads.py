"""Streaming aggregations over the download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bucketlens.plans.parsing import parse_downloads
from bucketlens.plans.requests import (
    all_non_empty,
    is_server_error,
    select_timed_downloads,
)
from bucketlens.plans.throughput import get_slot_speeds, aggregate_slot_totals
from bucketlens.sources.scratch import scratch_path
from bucketlens.streaming.batches import (
    read_result,
    replay_log,
    result_table,
    start_foreach_batch,
)
from bucketlens.streaming.changes import RETRACTED

_TOTAL_COLUMNS = "datetime STRING, speed FLOAT, count BIGINT, mean_speed FLOAT"
_ALERT_COLUMNS = f"uid STRING, window_start BIGINT, requests BIGINT, server_errors BIGINT, {RETRACTED} BOOLEAN"


def start_download_throughput(
    download_log: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of download speed per ten-minute slot, accepting arbitrarily late data.

    Reuses the batch job's aggregation, with one state row per slot. Each micro-batch upserts
    the totals of the slots it changed.
    """
    table = result_table(
        download_log.sparkSession, output_dir, _TOTAL_COLUMNS, ["datetime"]
    )
    return start_foreach_batch(
        aggregate_slot_totals(get_slot_speeds(parse_downloads(download_log))),
        table.add,
        output_dir,
        every,
    )


def start_error_alerts(
    download_log: DataFrame,
    output_dir: str,
    *,
    min_errors: int = 3,
    min_percent: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each account and 30-minute sliding window whose server errors meet both thresholds.

    Counts for all windows stay in keyed state, so an alert is retracted if later rows push the error rate below
    ``min_percent``. Error counts never decrease, so a window below ``min_errors`` has no alert to retract.
    """
    alerts = result_table(
        download_log.sparkSession, output_dir, _ALERT_COLUMNS, ["uid", "window_start"]
    )
    errors = F.col("server_errors")
    is_below_min_percent = errors * 100 < F.col("requests") * min_percent
    changes = (
        _count_by_window(download_log)
        .filter(errors >= min_errors)
        .withColumn(RETRACTED, is_below_min_percent)
    )
    return start_foreach_batch(changes, alerts.add, output_dir, every)


def _count_by_window(download_log: DataFrame) -> DataFrame:
    downloads_with_status = parse_downloads(
        download_log.filter(F.col("respcode").isNotNull())
    )
    return (
        select_timed_downloads(downloads_with_status, "uid", "respcode")
        .filter(all_non_empty("uid"))
        .withColumn(
            "window", F.window(F.timestamp_seconds("time"), "30 minutes", "10 minutes")
        )
        .groupBy("uid", F.unix_seconds("window.start").alias("window_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_server_error()).alias("server_errors"),
        )
    )


def query_stream_download_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the download log as a stream and return the throughput table."""
    output_dir = scratch_path(spark, "live-throughput")
    start_download_throughput(
        replay_log(spark, data_dir, "download_log"), output_dir
    ).awaitTermination()
    return read_result(spark, output_dir)


def query_stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the download log as a stream and return the active alerts."""
    output_dir = scratch_path(spark, "alerts")
    start_error_alerts(
        replay_log(spark, data_dir, "download_log"), output_dir
    ).awaitTermination()
    return read_result(spark, output_dir)
