"""Shared predicates and expressions over the parsed tables that keep definitions consistent across reports."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketlens.functions.addresses import client_address, domain_of, is_known_client
from bucketlens.functions.times import event_time
from bucketlens.operators.projection import select_with_pushdown_barrier


def is_served() -> Column:
    """Check whether a download returned full or partial object content."""
    return (F.col("method") == "GET") & F.col("respcode").isin(200, 206)


def is_full_download() -> Column:
    """Check whether a download returned the full object."""
    return (F.col("method") == "GET") & (F.col("respcode") == 200)


def is_failure() -> Column:
    return F.col("respcode") >= 400


def is_client_error() -> Column:
    return F.col("respcode").between(400, 499)


def is_server_error() -> Column:
    """Check for a status of 500 or higher, including the service's custom codes above 599."""
    return F.col("respcode") >= 500


def all_non_empty(*column_names: str) -> Column:
    """Check that none of the given string columns holds the default ``''``."""
    return reduce(operator.and_, [F.col(name) != "" for name in column_names])


def share_of(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows matching ``condition``, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))


def client() -> Column:
    """Extract the first address in a download's X-Forwarded-For chain as ``client``."""
    return client_address(F.col("x_forward_ip")).alias("client")


def has_client() -> Column:
    """Check whether the ``client`` column holds an address rather than a placeholder."""
    return is_known_client(F.col("client"))


def domain() -> Column:
    """Extract the ``domain`` used to access the bucket from a download's host."""
    return domain_of(F.col("host")).alias("domain")


def select_timed_downloads(downloads: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and the epoch ``time`` from downloads that have a valid timestamp."""
    with_datetime = downloads.filter(F.col("datetime").isNotNull())
    return select_with_pushdown_barrier(
        with_datetime, *columns, F.col("timestamp").alias("time")
    ).filter(F.col("time").isNotNull())


def select_timed_uploads(uploads: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and the epoch ``time`` from uploads that have a valid timestamp."""
    time = event_time(F.col("timestamp")).alias("time")
    return select_with_pushdown_barrier(uploads, *columns, time).filter(
        F.col("time").isNotNull()
    )


def get_object_writes(uploads: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``bucket``, ``key``, ``columns`` and ``time`` from uploads that successfully wrote an object."""
    successful_uploads = uploads.filter(F.col("respcode") == 200)
    return select_timed_uploads(successful_uploads, "bucket", "key", *columns).filter(
        all_non_empty("bucket", "key")
    )


def union_logs(
    download_df: DataFrame, upload_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union ``columns`` from both inputs, prepending a ``log_name`` column of ``download`` or ``upload``."""
    return download_df.select(F.lit("download").alias("log_name"), *columns).union(
        upload_df.select(F.lit("upload"), *columns)
    )
