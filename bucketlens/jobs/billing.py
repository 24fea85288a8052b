"""Usage metrics for account billing.

Duplicate records in the archive are counted once. Byte totals that overflow 64 bits are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketlens.functions.digests import row_digest
from bucketlens.functions.numbers import (
    byte_sum,
    content_length,
    narrow_to_long,
    nearest_rank,
    widen_to_decimal,
)
from bucketlens.functions.times import MINUTE, floor_to, utc_date
from bucketlens.plans.parsing import parse_downloads, parse_uploads
from bucketlens.plans.requests import (
    all_non_empty,
    is_served,
    select_timed_downloads,
    select_timed_uploads,
)
from bucketlens.schemas import RECORD
from bucketlens.sources.extract import read_table
from bucketlens.sources.hours import get_archive_span
from bucketlens.sources.outputs import overwrite_table
from bucketlens.sources.scratch import scratch_path

BILLING_SLOT = 5 * MINUTE


def daily_usage(download_log: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Aggregate requests, direct and CDN bytes sent, and uploads by account and UTC day."""
    downloads = _distinct_billable_downloads(
        download_log,
        is_served().alias("served"),
        all_non_empty("x_from_cdn").alias("cdn"),
    )
    record_digest = row_digest(*RECORD.names).alias("record")
    is_stored = (F.col("respcode") == 200) & all_non_empty("bucket", "key")
    uploads = select_timed_uploads(
        parse_uploads(upload_log, keep=[record_digest]),
        "record",
        "uid",
        is_stored.alias("stored"),
    )
    requests = downloads.withColumn("is_upload", F.lit(False)).unionByName(
        uploads.filter(all_non_empty("uid"))
        .distinct()
        .withColumn("is_upload", F.lit(True)),
        allowMissingColumns=True,
    )
    was_served = F.col("served")
    is_cdn = F.col("cdn")
    sent_bytes = F.col("sent_bytes")
    return requests.groupBy("uid", utc_date(F.col("time")).alias("day")).agg(
        F.count_if(~F.col("is_upload")).alias("download_requests"),
        F.count_if(was_served).alias("served_requests"),
        byte_sum(F.when(was_served & ~is_cdn, sent_bytes).otherwise(0)).alias(
            "direct_bytes"
        ),
        byte_sum(F.when(was_served & is_cdn, sent_bytes).otherwise(0)).alias(
            "cdn_bytes"
        ),
        F.count_if("is_upload").alias("upload_requests"),
        F.count_if("stored").alias("stored_uploads"),
    )


def write_daily_usage(
    download_log: DataFrame, upload_log: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``daily_usage`` partitioned by day and return it. A rerun overwrites the entire table."""
    return overwrite_table(daily_usage(download_log, upload_log), output_dir, "day")


def account_peak_bandwidth(download_log: DataFrame) -> DataFrame:
    """Compute each account's total bytes, and its peak and 95th-percentile bytes per five-minute slot.

    All slots from the log's first to last archive hour are included, with idle slots counting as 0. Idle slots are
    not materialized: the percentile is selected by descending rank, and is 0 if the account has too few active slots.
    """
    slots = get_archive_span(download_log, step=BILLING_SLOT)
    traffic = (
        _distinct_billable_downloads(download_log.filter(is_served()))
        .filter(F.col("time").between(slots.start, slots.stop - 1))
        .groupBy("uid", floor_to(F.col("time"), BILLING_SLOT).alias("slot"))
        .agg(F.sum(widen_to_decimal(F.col("sent_bytes"))).alias("bytes"))
    )
    rank_window = Window.partitionBy("uid").orderBy(F.desc("bytes"), "slot")
    rank, slot_bytes = F.col("place"), F.col("bytes")
    p95_rank = len(slots) + 1 - nearest_rank(95, F.lit(len(slots)).cast("long"))
    return (
        traffic.withColumn("place", F.row_number().over(rank_window))
        .groupBy("uid")
        .agg(
            narrow_to_long(F.sum(slot_bytes)).alias("total_bytes"),
            narrow_to_long(F.max(slot_bytes)).alias("peak_bytes"),
            F.when(F.max(slot_bytes) > 0, F.min_by("slot", rank))
            .otherwise(slots.start)
            .alias("peak_start"),
            narrow_to_long(
                F.max(F.when(rank == p95_rank, slot_bytes).otherwise(0))
            ).alias("p95_bytes"),
        )
    )


def _distinct_billable_downloads(
    download_log: DataFrame, *columns: Column
) -> DataFrame:
    """Return deduplicated billable downloads with ``uid``, ``time``, ``sent_bytes`` and ``columns``."""
    derived_columns = [
        row_digest(*RECORD.names).alias("record"),
        content_length(F.col("respheader")).alias("sent_bytes"),
    ]
    downloads = parse_downloads(download_log, keep=derived_columns)
    return (
        select_timed_downloads(downloads, "record", "uid", "sent_bytes", *columns)
        .filter(all_non_empty("uid"))
        .distinct()
    )


def query_account_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily usage table for the download and upload logs."""
    download_log = read_table(spark, data_dir, "download_log")
    upload_log = read_table(spark, data_dir, "upload_log")
    return write_daily_usage(download_log, upload_log, scratch_path(spark, "usage"))


def query_account_peak_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak and 95th-percentile five-minute traffic per account."""
    return account_peak_bandwidth(read_table(spark, data_dir, "download_log"))
