"""Upload service failures, latency and incomplete multipart uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.times import DAY, HOUR, floor_to
from bucketlens.operators.quantiles import exact_percentiles
from bucketlens.operators.running import running_totals
from bucketlens.operators.runs import compute_state_runs
from bucketlens.plans.parsing import is_form_upload, read_uploads
from bucketlens.plans.requests import (
    all_non_empty,
    is_client_error,
    is_failure,
    is_server_error,
    select_timed_uploads,
)
from bucketlens.schemas import UPLOAD
from bucketlens.sources.hours import get_archive_span
from bucketlens.sources.scratch import materialize

_MULTIPART_PATH = r"\A/(?:(?:begin|complete)/[^/]+|piece/[^/]+/\d+)\z"


def upload_health(uploads: DataFrame) -> DataFrame:
    """Return hourly outcome counts and exact p95 latency per endpoint, reporting form uploads separately."""
    group_keys = ["hour_start", "host", "kind"]
    kind = F.when(is_form_upload(), "form").otherwise("other").alias("kind")
    duration = F.when(F.col("resptime") >= 0, F.col("resptime")).alias("duration")
    counts_by_duration = materialize(
        select_timed_uploads(uploads, "host", kind, "respcode", duration)
        .withColumn("hour_start", floor_to(F.col("time"), HOUR))
        .groupBy(*group_keys, "duration")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("respcode").between(200, 299)).alias("succeeded"),
            F.count_if(is_client_error()).alias("refused"),
            F.count_if(is_server_error()).alias("server_errors"),
        )
    )
    outcomes = counts_by_duration.groupBy(group_keys).agg(
        *[
            F.sum(name).alias(name)
            for name in ("requests", "succeeded", "refused", "server_errors")
        ]
    )
    latency = exact_percentiles(
        counts_by_duration,
        group_keys,
        "duration",
        {"p95_resptime": 95},
        weight="requests",
    )
    return outcomes.join(latency.drop("count"), group_keys, "left")


def upload_failure_streaks(uploads: DataFrame, *, at_least: int = 3) -> DataFrame:
    """Find runs of ``at_least`` or more consecutive failures per account and IP address, with recovery times."""
    uploader_keys = ["uid", "x_real_ip"]
    attempts = (
        select_timed_uploads(
            uploads.filter(F.col("respcode").isNotNull()), *UPLOAD.names
        )
        .filter(all_non_empty(*uploader_keys))
        .distinct()
        .withColumn("failed", is_failure())
    )
    runs = compute_state_runs(
        attempts, uploader_keys, ties=["timestamp", "respcode"], state=["failed"]
    )
    streaks = runs.filter(F.col("failed") & (F.col("events") >= at_least))
    start_hour = floor_to(F.col("start_time"), HOUR)
    return running_totals(
        streaks, uploader_keys, start_hour, ["run"], streak=F.lit(1)
    ).select(
        *uploader_keys,
        "streak",
        F.col("events").alias("failures"),
        "start_time",
        "end_time",
        F.col("respcode").alias("last_respcode"),
        F.col("next_time").alias("recovered_time"),
    )


def multipart_upload_outcomes(
    uploads: DataFrame, *, abandoned_after: int = DAY
) -> DataFrame:
    """Classify each multipart upload as ``completed``, ``open`` or ``abandoned``.

    An incomplete upload is abandoned if it has been idle for over ``abandoned_after`` seconds when the log ends.
    """
    log_end = get_archive_span(uploads).stop
    path = F.col("path")
    is_success = F.col("respcode") == 200
    outcome = (
        F.when(F.bool_or(is_success & path.startswith("/complete/")), "completed")
        .when(F.max("time") < log_end - abandoned_after, "abandoned")
        .otherwise("open")
    )
    return (
        select_timed_uploads(
            uploads.filter(path.rlike(_MULTIPART_PATH)), "path", "respcode", "uid"
        )
        .groupBy(F.split(path, "/")[2].alias("upload_id"))
        .agg(
            F.coalesce(F.min(F.nullif("uid", F.lit(""))), F.lit("")).alias("uid"),
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count_distinct(
                F.when(is_success & path.startswith("/piece/"), path)
            ).alias("pieces"),
            F.count_if(is_failure()).alias("failed_requests"),
            outcome.alias("outcome"),
        )
    )


def query_upload_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly outcome counts and tail latency per upload endpoint."""
    return upload_health(read_uploads(spark, data_dir))


def query_upload_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of three or more consecutive failed requests per uploader."""
    return upload_failure_streaks(read_uploads(spark, data_dir))


def query_multipart_upload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each multipart upload."""
    return multipart_upload_outcomes(read_uploads(spark, data_dir))
