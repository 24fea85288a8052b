"""Temp view names and helpers for exposing pipeline stages to Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LOG = "log"
DOWNLOADS = "parsed_req_io_log"
UPLOADS = "parsed_up_log"
RESTORED_DOWNLOADS = "parsedtslog"
REJECTED_LINES = "rejected_lines"
REQUEST_SPEEDS = "result_timespeed"
SPEED_SUMS = "result_speedsum"
REQUEST_COUNTS = "result_timecount"

_ALL_VIEWS = (
    RAW_LOG,
    DOWNLOADS,
    UPLOADS,
    RESTORED_DOWNLOADS,
    REJECTED_LINES,
    REQUEST_SPEEDS,
    SPEED_SUMS,
    REQUEST_COUNTS,
)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temp view ``name`` from ``df`` and return ``df`` unchanged."""
    df.createOrReplaceTempView(name)
    return df


def drop_all_views(spark: SparkSession) -> None:
    """Drop all pipeline temp views so that queries cannot read stale data from a previous load."""
    for name in _ALL_VIEWS:
        spark.catalog.dropTempView(name)
