"""Correlate downloads with uploads of the same object.

A hot object may be both read and overwritten very often, so these reports avoid many-to-many joins between
its downloads and uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.times import DAY, HOUR, MINUTE, floor_to
from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.running import preceding_maxima
from bucketlens.plans.enrichment import (
    get_object_reads,
    build_object_timeline,
    with_bucket,
)
from bucketlens.plans.parsing import read_downloads, read_uploads
from bucketlens.plans.requests import domain, get_object_writes, select_timed_downloads
from bucketlens.sources.extract import read_table
from bucketlens.sources.scratch import materialize

#: Exclusive upper bound of each age class, in seconds. Ages past the last class are labeled ``older``.
AGE_CLASSES = {"minute": MINUTE, "hour": HOUR, "day": DAY}

_OBJECT_KEYS = ["bucket", "key"]


def upload_to_first_download(
    downloads: DataFrame, uploads: DataFrame, domains: DataFrame
) -> DataFrame:
    """Compute each uploaded object's read count and first and last read times since its first upload."""
    first_uploads = materialize(
        get_object_writes(uploads)
        .groupBy(_OBJECT_KEYS)
        .agg(F.min("time").alias("upload_time"))
    )
    reads = lookup_join(
        get_object_reads(downloads, domains), first_uploads, _OBJECT_KEYS
    )
    return (
        first_uploads.unionByName(
            reads.filter(F.col("time") >= F.col("upload_time")),
            allowMissingColumns=True,
        )
        .groupBy(*_OBJECT_KEYS, "upload_time")
        .agg(
            F.count("time").alias("downloads"),
            F.min("time").alias("first_read"),
            F.max("time").alias("last_read"),
        )
        .withColumn("wait_seconds", F.col("first_read") - F.col("upload_time"))
    )


def download_object_age(
    downloads: DataFrame, uploads: DataFrame, domains: DataFrame
) -> DataFrame:
    """Count reads by bucket and time since the object's latest upload (``unknown`` if no prior upload is logged)."""
    time, has_write = F.col("time"), F.col("written")
    timeline = build_object_timeline(
        get_object_reads(downloads, domains), get_object_writes(uploads)
    )
    with_previous_write = preceding_maxima(
        timeline,
        _OBJECT_KEYS,
        floor_to(time, HOUR),
        [time],
        earlier_write=F.when(has_write, time),
    )
    age = F.when(has_write, 0).otherwise(time - F.col("earlier_write"))
    age_class = F.when(age.isNull(), "unknown")
    for name, upper_bound in AGE_CLASSES.items():
        age_class = age_class.when(age < upper_bound, name)
    return (
        with_previous_write.filter(F.col("reads") > 0)
        .groupBy("bucket", age_class.otherwise("older").alias("age_class"))
        .agg(F.sum("reads").alias("requests"), F.count_distinct("key").alias("objects"))
    )


def read_after_write_misses(
    downloads: DataFrame,
    uploads: DataFrame,
    domains: DataFrame,
    *,
    within: int = 5 * MINUTE,
) -> DataFrame:
    """Find requests that returned 404 at most ``within`` seconds after the object was written.

    Write times are collected per object into periods of ``within`` seconds, and each is also copied to the next
    period. This bounds the number of distinct timestamps per array and lets each miss join on its own period only.
    """
    time = F.col("time")
    period = floor_to(time, within)
    recent_writes = materialize(
        get_object_writes(uploads)
        .withColumn("period", F.explode(F.array(period, period + within)))
        .groupBy(*_OBJECT_KEYS, "period")
        .agg(F.collect_set("time").alias("write_times"))
    )
    not_found = downloads.filter(
        F.col("method").isin("GET", "HEAD") & (F.col("respcode") == 404)
    )
    misses = with_bucket(
        select_timed_downloads(not_found, domain(), "key", "host", "datetime"), domains
    )
    latest_write_time = F.array_max(
        F.filter(
            "write_times", lambda write_time: write_time.between(time - within, time)
        )
    )
    return (
        lookup_join(
            misses.withColumn("period", period),
            recent_writes,
            [*_OBJECT_KEYS, "period"],
        )
        .withColumn("upload_time", latest_write_time)
        .filter(F.col("upload_time").isNotNull())
        .withColumn("seconds_after", time - F.col("upload_time"))
        .select(*_OBJECT_KEYS, "host", "datetime", "upload_time", "seconds_after")
    )


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    domains = read_table(spark, data_dir, "bucket_domains")
    return read_downloads(spark, data_dir), read_uploads(spark, data_dir), domains


def query_upload_to_first_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last read times of each uploaded object."""
    return upload_to_first_download(*_read_inputs(spark, data_dir))


def query_download_object_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of object age at read time for each bucket."""
    return download_object_age(*_read_inputs(spark, data_dir))


def query_read_after_write_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 404 responses that occurred within five minutes after the object was written."""
    return read_after_write_misses(*_read_inputs(spark, data_dir))
