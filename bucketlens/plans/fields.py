"""Extraction of individual log fields, for ad hoc queries that the fixed parsed tables do not cover."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.headers import header_field, header_object, nested_field
from bucketlens.functions.numbers import object_size
from bucketlens.functions.times import epoch_seconds
from bucketlens.plans.parsing import restore_downloads, upload_uid
from bucketlens.sources.extract import read_table


def with_header_fields(
    log: DataFrame, header: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add a string column per entry of ``fields``, which maps output columns to fields in the ``header`` column."""
    return log.withColumns(
        {column: header_field(F.col(header), name) for column, name in fields.items()}
    )


def with_header_objects(
    log: DataFrame, header: str, objects: Mapping[str, str]
) -> DataFrame:
    """Add a JSON string column per entry of ``objects``. Each can be passed as ``header`` for further extraction."""
    return log.withColumns(
        {column: header_object(F.col(header), name) for column, name in objects.items()}
    )


def with_nested_fields(
    log: DataFrame, header: str, inside: str, fields: Mapping[str, str]
) -> DataFrame:
    """Extract fields like ``with_header_fields``, but only from the nested object named ``inside``."""
    field_cols = {
        column: nested_field(F.col(header), inside, name)
        for column, name in fields.items()
    }
    return log.withColumns(field_cols)


def convert_times_in_zone(log: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return each timestamp string with its epoch seconds in UTC and ``time_zone``, to match tables built in that zone."""
    timestamp = F.col("timestamp")
    return log.select(
        timestamp.alias("datetime"),
        epoch_seconds(timestamp).alias("utc_seconds"),
        epoch_seconds(timestamp, time_zone).alias("zone_seconds"),
    )


def query_header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract download headers that the parsed table omits."""
    request_fields = {"referer": "Referer", "byte_range": "Range"}
    response_fields = {
        "content_length": "Content-Length",
        "etag": "Etag",
        "request_id": "X-Request-Id",
        "utype": "utype",
    }
    return (
        read_table(spark, data_dir, "download_log")
        .transform(with_header_fields, "reqheader", request_fields)
        .transform(with_header_fields, "respheader", response_fields)
        .select("timestamp", "path", *request_fields, *response_fields)
    )


def query_header_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each upload's tokens and storage details as JSON strings, along with selected nested fields."""
    return (
        read_table(spark, data_dir, "upload_log")
        .transform(with_header_objects, "reqheader", {"request_token": "Token"})
        .transform(
            with_header_objects,
            "respheader",
            {"response_token": "Token", "rs_info": "rs-info"},
        )
        .transform(with_header_fields, "request_token", {"utype": "utype"})
        .transform(with_header_fields, "rs_info", {"fsize": "fsize", "hash": "hash"})
        .select(
            "timestamp",
            "path",
            "request_token",
            "response_token",
            "rs_info",
            "utype",
            "fsize",
            "hash",
        )
    )


def query_header_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the account IDs from each upload's request and response tokens, and the object's bucket and key."""
    return (
        read_table(spark, data_dir, "upload_log")
        .transform(with_nested_fields, "reqheader", "Token", {"request_uid": "uid"})
        .transform(with_nested_fields, "respheader", "Token", {"response_uid": "uid"})
        .transform(
            with_nested_fields,
            "respheader",
            "rs-info",
            {"bucket": "bucket", "key": "key"},
        )
        .select("timestamp", "path", "request_uid", "response_uid", "bucket", "key")
    )


def query_upload_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account ID that each upload request is attributed to."""
    return read_table(spark, data_dir, "upload_log").select(
        "timestamp", "path", upload_uid().alias("uid")
    )


def query_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert download timestamps to epoch seconds in UTC and UTC+08:00."""
    return convert_times_in_zone(read_table(spark, data_dir, "download_log"), "+08:00")


def query_object_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's object size as a raw string and as a parsed number."""
    response_header = F.col("respheader")
    return read_table(spark, data_dir, "download_log").select(
        "timestamp",
        "path",
        header_field(response_header, "Fsize").alias("fsize_text"),
        object_size(response_header).alias("fsize"),
    )


def query_restore_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the integer fields of every well-formed dump line."""
    restored = restore_downloads(read_table(spark, data_dir, "download_dump"))
    return restored.select("timestamp", "respcode", "resptime", "fsize")
