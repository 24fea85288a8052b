"""Tables that are updated incrementally as new archive dates arrive.

::

    OUTPUT/loads/date=YYYY-MM-DD    partial aggregates for that archive date
    OUTPUT/table                    all loads merged, as a plain Parquet table

Each load reads only its own date partition and is written atomically. The table is rebuilt from the loads once
per run, regardless of how many dates were added, so a job can be interrupted at any point and safely rerun.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.plans.parsing import parse_downloads, parse_uploads
from bucketlens.plans.requests import get_object_writes
from bucketlens.plans.throughput import get_slot_speeds
from bucketlens.sources.archive import list_archive_dates, read_archive_dates
from bucketlens.sources.extract import as_archive
from bucketlens.sources.filesystem import FileSystem
from bucketlens.sources.outputs import overwrite_partitions, overwrite_table
from bucketlens.sources.scratch import scratch_path


def merge_throughput(
    spark: SparkSession, root: str, dates: Iterable[date], output_dir: str
) -> DataFrame:
    """Merge the downloads archived under ``dates`` into the per-slot throughput table and return the table.

    Late-arriving rows update the slots written by earlier dates. Dates that are already loaded are skipped, so
    load a date only once it is complete. A date with no rows yet is not marked as loaded and can be retried.
    """
    download_log = read_archive_dates(
        spark, root, set(dates) - set(loaded_dates(spark, output_dir))
    )
    updates = (
        get_slot_speeds(parse_downloads(download_log, keep=["date"]), "date")
        .groupBy("date", "datetime")
        .agg(F.count("*").alias("count"), F.sum("speed").alias("speed"))
    )
    slots = (
        overwrite_partitions(updates, f"{output_dir}/loads", "date")
        .groupBy("datetime")
        .agg(
            F.sum("count").alias("requests"),
            F.sum("speed").alias("speed_sum"),
            (F.sum("speed") / F.sum("count")).alias("mean_speed"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return overwrite_table(slots, f"{output_dir}/table")


def upsert_object_catalog(
    spark: SparkSession, root: str, dates: Iterable[date], output_dir: str
) -> DataFrame:
    """Upsert the uploads archived under ``dates`` into the object catalog and return the catalog.

    Each row holds an object's first and last write time and its latest writer. These are min/max aggregates, so
    dates can be loaded in any order, and a date that has received more data can simply be reprocessed.
    """
    uploads = parse_uploads(read_archive_dates(spark, root, dates), keep=["date"])
    writer_cols = ["timestamp", "uid", "x_real_ip"]
    updates = (
        get_object_writes(uploads, "date", *writer_cols)
        .groupBy("date", "bucket", "key")
        .agg(
            F.min("time").alias("first_time"),
            F.max(F.struct("time", *writer_cols)).alias("last"),
        )
    )
    catalog = (
        overwrite_partitions(updates, f"{output_dir}/loads", "date")
        .groupBy("bucket", "key")
        .agg(F.min("first_time").alias("first_time"), F.max("last").alias("last"))
        .select(
            "bucket",
            "key",
            "first_time",
            F.col("last.time").alias("last_time"),
            "last.uid",
            "last.x_real_ip",
        )
    )
    return overwrite_table(catalog, f"{output_dir}/table")


def loaded_dates(spark: SparkSession, output_dir: str) -> list[date]:
    """Return the archive dates already loaded into the table in ``output_dir``, oldest first."""
    partition_dirs = FileSystem(spark, output_dir).children(f"{output_dir}/loads")
    return [date.fromisoformat(name.removeprefix("date=")) for name in partition_dirs]


def query_throughput_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all dates except the last, then merge the last date twice to simulate a rerun."""
    root = as_archive(spark, data_dir, "download_log")
    output_dir = scratch_path(spark, "throughput")
    dates = list_archive_dates(spark, root)
    merge_throughput(spark, root, dates[:-1], output_dir)
    merge_throughput(spark, root, dates[-1:], output_dir)
    return merge_throughput(spark, root, dates[-1:], output_dir)


def query_object_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object catalog after upserting every date in the upload archive."""
    root = as_archive(spark, data_dir, "upload_log")
    return upsert_object_catalog(
        spark, root, list_archive_dates(spark, root), scratch_path(spark, "catalog")
    )
