"""Download speed by delivery route and client network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.numbers import content_length, transfer_speed
from bucketlens.plans.enrichment import with_network
from bucketlens.plans.parsing import parse_downloads, read_downloads
from bucketlens.plans.requests import client, all_non_empty
from bucketlens.plans.throughput import get_measured_downloads
from bucketlens.sources.extract import read_table


def speed_by_route(downloads: DataFrame) -> DataFrame:
    """Aggregate speed by scheme, CDN and storage class with all subtotals; null marks a rolled-up dimension.

    ``pooled_speed`` is total bytes divided by total time. Requests are pre-aggregated before the cube to
    avoid expanding each one into eight rows.
    """
    dimensions = ["scheme", "x_from_cdn", "file_type"]
    route_totals = (
        get_measured_downloads(downloads, *dimensions, "resptime")
        .groupBy(dimensions)
        .agg(
            F.count("*").alias("count"),
            F.sum("speed").alias("speed_sum"),
            F.sum(F.col("fsize").cast("double")).alias("bytes"),
            F.sum(F.col("resptime").cast("double")).alias("milliseconds"),
        )
    )
    return route_totals.cube(dimensions).agg(
        F.sum("count").alias("requests"),
        (F.sum("speed_sum") / F.sum("count")).alias("mean_speed"),
        transfer_speed(F.sum("bytes"), F.sum("milliseconds")).alias("pooled_speed"),
    )


def speed_by_network(downloads: DataFrame, networks: DataFrame) -> DataFrame:
    """Aggregate speed by client carrier and area, with one network lookup per distinct client."""
    client_totals = (
        get_measured_downloads(downloads, client())
        .groupBy("client")
        .agg(F.count("*").alias("count"), F.sum("speed").alias("speed_sum"))
    )
    return (
        with_network(client_totals, networks)
        .groupBy("carrier", "area")
        .agg(
            F.sum("count").alias("requests"),
            F.count_if(all_non_empty("client")).alias("clients"),
            (F.sum("speed_sum") / F.sum("count")).alias("mean_speed"),
        )
    )


def range_request_speed(download_log: DataFrame) -> DataFrame:
    """Compare speed based on object size with speed based on bytes sent, per archive date and status code."""
    sent_bytes = content_length(F.col("respheader")).alias("sent_bytes")
    downloads = parse_downloads(
        download_log.filter(F.col("resptime") > 0), keep=["date", sent_bytes]
    )
    return (
        get_measured_downloads(downloads, "date", "respcode", "resptime", "sent_bytes")
        .filter(F.col("sent_bytes") > 0)
        .groupBy("date", "respcode")
        .agg(
            F.count("*").alias("requests"),
            F.avg("speed").alias("reported_mean"),
            F.avg(transfer_speed(F.col("sent_bytes"), F.col("resptime"))).alias(
                "sent_mean"
            ),
        )
        .withColumn("overstatement", F.col("reported_mean") / F.col("sent_mean"))
    )


def query_speed_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed by scheme, CDN and storage class, with subtotals."""
    return speed_by_route(read_downloads(spark, data_dir))


def query_speed_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed by client carrier and area."""
    return speed_by_network(
        read_downloads(spark, data_dir), read_table(spark, data_dir, "ip_networks")
    )


def query_range_request_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor by which range request speed is overstated."""
    return range_request_speed(read_table(spark, data_dir, "download_log"))
