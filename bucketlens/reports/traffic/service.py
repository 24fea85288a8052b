"""Download service availability, retry and concurrency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.numbers import integer_divide
from bucketlens.functions.times import HOUR, MINUTE, floor_to, utc_date
from bucketlens.operators.running import running_totals
from bucketlens.operators.sliding import with_forward_window_aggregates
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.requests import (
    client,
    domain,
    has_client,
    is_client_error,
    is_served,
    is_server_error,
    select_timed_downloads,
)
from bucketlens.sources.extract import read_table
from bucketlens.sources.hours import get_archive_span


def bucket_availability(downloads: DataFrame, domains: DataFrame) -> DataFrame:
    """Return daily errors and availability per bucket across its domains; unmatched domains are grouped as ``''``.

    Requests are pre-aggregated by domain and day, so the join has no hot key.
    """
    count_exprs = {
        "requests": F.count("*"),
        "not_found": F.count_if(F.col("respcode") == 404),
        "client_errors": F.count_if(is_client_error()),
        "server_errors": F.count_if(is_server_error()),
    }
    return (
        select_timed_downloads(
            downloads.filter(F.col("respcode").isNotNull()), domain(), "respcode"
        )
        .groupBy("domain", utc_date(F.col("time")).alias("day"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .join(domains.withColumnRenamed("uid", "owner_uid"), "domain", "left")
        .fillna("", ["bucket", "owner_uid"])
        .groupBy("bucket", "owner_uid", "day")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
        .withColumn("availability", 1 - F.col("server_errors") / F.col("requests"))
    )


def download_retry_outcomes(
    downloads: DataFrame, *, within: int = 5 * MINUTE
) -> DataFrame:
    """Count hourly server errors and how many were retried and recovered ``within`` seconds.

    Availability alone cannot distinguish transient errors, which only delay the user, from failed downloads.
    A retry is a GET in a later second from the same client for the same domain and path, ignoring the query
    string. An error counts as recovered if a retry is served.
    """
    retry_keys = ["client", "domain", "path"]
    path = F.substring_index("path", "?", 1).alias("path")
    get_requests = downloads.filter(
        (F.col("method") == "GET") & F.col("path").isNotNull()
    )
    per_second_outcomes = (
        select_timed_downloads(
            get_requests,
            client(),
            domain(),
            path,
            "respcode",
            is_served().alias("is_served"),
        )
        .filter(has_client())
        .groupBy(*retry_keys, "time")
        .agg(
            F.count_if(is_server_error()).alias("errors"),
            F.bool_or("is_served").alias("served"),
        )
    )
    time, errors = F.col("time"), F.col("errors")
    latest_times = {
        "retried": F.max(time),
        "recovered": F.max(F.when(F.col("served"), time)),
    }
    return (
        with_forward_window_aggregates(
            per_second_outcomes, retry_keys, within, **latest_times
        )
        .filter(errors > 0)
        .groupBy(floor_to(time, HOUR).alias("hour_start"))
        .agg(
            F.sum(errors).alias("server_errors"),
            *[
                F.sum(F.when(F.col(name) > time, errors).otherwise(0)).alias(name)
                for name in latest_times
            ],
        )
    )


def peak_concurrency(downloads: DataFrame) -> DataFrame:
    """Return the peak concurrent downloads for every archive hour and the first second that reached the peak.

    Each request emits a +1 event when it starts and a -1 event after it ends, so the cost is independent of
    its duration. Concurrency is the running sum of these deltas.
    """
    span = get_archive_span(downloads)
    start_time = F.col("time")
    end_time = start_time + integer_divide(F.col("resptime"), 1_000) + 1
    deltas = select_timed_downloads(
        downloads.filter(F.col("resptime") >= 0), "resptime"
    ).select(
        F.stack(
            F.lit(2),
            *(start_time, F.lit(1), start_time >= span.start),
            *(end_time, F.lit(-1), F.lit(False)),
        ).alias("second", "step", "starts")
    )
    hour_spine = downloads.sparkSession.range(span.start, span.stop, HOUR).select(
        "id", F.lit(0), F.lit(False)
    )
    per_second_deltas = (
        deltas.filter(F.col("second") < span.stop)
        .union(hour_spine)
        .groupBy(F.greatest("second", F.lit(span.start)).alias("second"))
        .agg(F.sum("step").alias("step"), F.count_if("starts").alias("starts"))
        .withColumn("hour_start", floor_to(F.col("second"), HOUR))
    )
    return (
        running_totals(
            per_second_deltas,
            [],
            F.col("hour_start"),
            ["second"],
            in_flight=F.col("step"),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("starts").alias("started"),
            F.max("in_flight").alias("peak"),
            F.min_by("second", F.struct(-F.col("in_flight"), "second")).alias(
                "peak_time"
            ),
        )
    )


def query_bucket_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily availability and error counts per bucket."""
    return bucket_availability(
        read_downloads(spark, data_dir), read_table(spark, data_dir, "bucket_domains")
    )


def query_download_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly server errors and how many were recovered by a retry within five minutes."""
    return download_retry_outcomes(read_downloads(spark, data_dir))


def query_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent downloads per hour."""
    return peak_concurrency(read_downloads(spark, data_dir))
