"""Per-client activity: sessions, request bursts and range requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.headers import header_field
from bucketlens.functions.numbers import byte_sum, integer_divide, widen_to_decimal
from bucketlens.functions.times import MINUTE, floor_to
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.operators.running import preceding_maxima
from bucketlens.operators.sessions import label_sessions
from bucketlens.operators.sliding import with_forward_window_aggregates
from bucketlens.plans.parsing import parse_downloads, read_downloads
from bucketlens.plans.requests import (
    client,
    all_non_empty,
    has_client,
    is_failure,
    select_timed_downloads,
)
from bucketlens.sources.extract import read_table

_CONTENT_RANGE = r"\Abytes (\d{1,18})-(\d{1,18})/(\d{1,18})\z"


def client_sessions(downloads: DataFrame, *, idle: int = 30 * MINUTE) -> DataFrame:
    """Sessionize requests by client and user agent, splitting on gaps of more than ``idle`` seconds."""
    session_keys = ["client", "user_agent"]
    activity_by_period = (
        select_timed_downloads(
            downloads.fillna("", "user_agent"),
            client(),
            "user_agent",
            "uid",
            "key",
            "respcode",
        )
        .filter(has_client())
        .groupBy(
            *session_keys, "uid", "key", floor_to(F.col("time"), idle).alias("period")
        )
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count("*").alias("requests"),
            F.count_if(is_failure()).alias("errors"),
        )
    )
    return (
        label_sessions(activity_by_period, session_keys, idle)
        .groupBy(*session_keys, "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("requests").alias("requests"),
            F.count_distinct("uid", F.nullif("key", F.lit(""))).alias("objects"),
            F.sum("errors").alias("errors"),
        )
        .drop("session")
    )


def client_request_bursts(
    downloads: DataFrame, *, seconds: int = MINUTE, at_least: int = 20
) -> DataFrame:
    """Find clients with ``at_least`` or more requests in any sliding window of length ``seconds``."""
    counts_per_second = (
        select_timed_downloads(downloads, client(), "respcode")
        .filter(has_client())
        .groupBy("client", "time")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("respcode") == 404).alias("misses"),
        )
    )
    return (
        with_forward_window_aggregates(
            counts_per_second, ["client"], seconds - 1, burst=F.sum("count")
        )
        .groupBy("client")
        .agg(
            F.max("burst").alias("peak_requests"),
            F.min_by("time", F.struct(-F.col("burst"), "time")).alias("peak_start"),
            F.sum("count").alias("requests"),
            F.sum("misses").alias("not_found"),
        )
        .filter(F.col("peak_requests") >= at_least)
    )


def heavy_clients(downloads: DataFrame, *, one_in: int = 500) -> DataFrame:
    """Find heavy hitters: clients that account for at least ``1 / one_in`` of requests.

    Counts are exact. Partial aggregation shuffles only one address and count per client and task, which
    is cheap compared with reading the headers, so an approximate sketch would save very little.
    """
    counts = (
        select_with_pushdown_barrier(downloads, client())
        .filter(has_client())
        .groupBy("client")
        .count()
    )
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(
        "client",
        F.col("count").alias("estimated_requests"),
        total.alias("total_requests"),
    ).filter(F.col("estimated_requests") * one_in >= F.col("total_requests"))


def range_coverage(download_log: DataFrame) -> DataFrame:
    """Compute the total bytes requested and distinct bytes covered by range requests, per client and object.

    Ranges are sorted by start offset, and each contributes only the bytes past the maximum preceding end offset.
    """
    download_keys = ["client", "uid", "key", "total_bytes"]
    first_byte = F.col("first")
    last_byte = F.col("last")
    # This block width bounds both the ranges per block and the blocks per download by ceil(sqrt(total_bytes)).
    block_id = integer_divide(first_byte, F.ceil(F.sqrt("total_bytes")))
    ranges = (
        _parse_byte_ranges(download_log)
        .groupBy(*download_keys, "first")
        .agg(
            F.max(last_byte).alias("last"),
            F.count("*").alias("count"),
            F.sum(widen_to_decimal(last_byte - first_byte + 1)).alias("bytes"),
        )
    )
    new_bytes = F.greatest(last_byte - F.greatest("furthest", first_byte - 1), F.lit(0))
    return (
        preceding_maxima(ranges, download_keys, block_id, ["first"], furthest=last_byte)
        .groupBy(download_keys)
        .agg(
            F.sum("count").alias("requests"),
            byte_sum(F.col("bytes")).alias("requested_bytes"),
            F.sum(new_bytes).alias("covered_bytes"),
        )
        .withColumn("complete", F.col("covered_bytes") == F.col("total_bytes"))
    )


def _parse_byte_ranges(download_log: DataFrame) -> DataFrame:
    range_requests = download_log.filter(
        (F.col("method") == "GET") & (F.col("respcode") == 206)
    )
    content_range = F.replace(
        header_field(F.col("respheader"), "Content-Range"), F.lit("\\")
    ).alias("content_range")
    bounds = [
        F.nullif(F.regexp_extract("content_range", _CONTENT_RANGE, group), F.lit(""))
        .cast("long")
        .alias(name)
        for group, name in enumerate(("first", "last", "total_bytes"), start=1)
    ]
    return (
        select_with_pushdown_barrier(
            parse_downloads(range_requests, keep=[content_range]),
            client(),
            "uid",
            "key",
            *bounds,
        )
        .filter(has_client() & all_non_empty("uid", "key"))
        .filter(
            (F.col("first") <= F.col("last")) & (F.col("last") < F.col("total_bytes"))
        )
    )


def query_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's sessions, using a 30-minute inactivity timeout."""
    return client_sessions(read_downloads(spark, data_dir))


def query_client_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients that made at least 20 requests within one minute."""
    return client_request_bursts(read_downloads(spark, data_dir))


def query_approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients that account for at least 1 in 500 requests."""
    return heavy_clients(read_downloads(spark, data_dir))


def query_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte coverage of range requests per client and object."""
    return range_coverage(read_table(spark, data_dir, "download_log"))
