"""Sketches and samples of the download log that answer later queries without rescanning it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.times import utc_date
from bucketlens.operators.sampling import sample_per_group
from bucketlens.plans.parsing import parse_downloads, read_downloads
from bucketlens.plans.requests import (
    client,
    all_non_empty,
    has_client,
    select_timed_downloads,
)
from bucketlens.schemas import DOWNLOAD
from bucketlens.sources.extract import read_table
from bucketlens.sources.outputs import overwrite_partitions
from bucketlens.sources.scratch import scratch_path

#: 2**14 registers per sketch give a standard error of 0.8% in at most 16 kB, and far less at low cardinality.
SKETCH_BITS = 14


def store_audience_sketches(downloads: DataFrame, output_dir: str) -> DataFrame:
    """Write ``requests`` and a HyperLogLog ``sketch`` of clients per account and UTC day; return the full table.

    The output is partitioned by archive date, and a run overwrites only the dates in its input. Rows that arrive a
    day late therefore add another sketch for their event day instead of overwriting the existing one.
    """
    sketches = (
        select_timed_downloads(downloads, "uid", client(), "date")
        .filter(all_non_empty("uid") & has_client())
        .groupBy("date", "uid", utc_date(F.col("time")).alias("day"))
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg("client", SKETCH_BITS).alias("sketch"),
        )
    )
    return overwrite_partitions(sketches, output_dir, "date")


def audience_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the request count and estimated distinct clients per account over an inclusive date range."""
    return (
        sketches.filter(F.col("day").between(start_date, end_date))
        .groupBy("uid")
        .agg(
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("clients"),
        )
    )


def daily_and_weekly_audience(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct clients for each day on which an account was active."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy("uid", F.date_add("day", "days_later").alias("day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("requests"))).alias("requests"),
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_same_day, F.col("sketch")))
            ).alias("daily_clients"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_clients"),
        )
        .filter(F.col("requests").isNotNull())
    )


def sample_requests_per_account(
    downloads: DataFrame, *, size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` downloads per account. Sum ``weight`` to estimate the original counts.

    If ``downloads`` has a ``row_id`` column, the sample is deterministic for a seed regardless of partitioning.
    """
    if "row_id" not in downloads.columns:
        return sample_per_group(downloads.select(DOWNLOAD.names), ["uid"], size, seed)
    with_row_id = downloads.select(*DOWNLOAD.names, "row_id")
    return sample_per_group(with_row_id, ["uid"], size, seed, F.col("row_id")).drop(
        "row_id"
    )


def query_approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct clients per account from stored sketches."""
    sketches = store_audience_sketches(
        read_downloads(spark, data_dir), scratch_path(spark, "audiences")
    )
    return daily_and_weekly_audience(sketches)


def query_sample_requests_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of up to 100 downloads per account, with sampling weights."""
    row_id = F.xxhash64(
        "_metadata.file_name", "_metadata.row_index", "date", "hour"
    ).alias("row_id")
    return sample_requests_per_account(
        parse_downloads(read_table(spark, data_dir, "download_log"), keep=[row_id])
    )
