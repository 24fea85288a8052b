"""Jobs that reload a saved text dump, so that an analysis can be repeated without the raw archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.plans import views
from bucketlens.plans.parsing import rejected_lines, restore_downloads
from bucketlens.plans.throughput import (
    STANDARD_FILTER,
    SpeedFilter,
    get_measured_downloads,
    publish_throughput,
)
from bucketlens.session import clone_session, get_shuffle_partitions
from bucketlens.sources.dump import read_dump
from bucketlens.sources.extract import as_dump
from bucketlens.sources.outputs import empty_table, overwrite_table
from bucketlens.sources.scratch import scratch_path


@dataclass(frozen=True)
class RestoredDump:
    """The typed ``downloads`` parsed from a dump, and its ``rejects`` with columns ``file_name, value``."""

    downloads: DataFrame
    rejects: DataFrame


def restore_dump(
    spark: SparkSession,
    root: str,
    pattern: str = "*/*",
    *,
    cache: bool = False,
    rejects_dir: str | None = None,
) -> RestoredDump:
    """Rebuild the download table from the files that match ``pattern``, and quarantine malformed lines.

    Both are published as views, and the rejects are also saved if ``rejects_dir`` is given. With ``cache``,
    the parsed rows are persisted so that later queries do not read or parse the files again. The cache is
    released by ``downloads.unpersist()`` or when another dump replaces the view.
    """
    scan = read_dump(_small_file_session(spark), root, pattern)
    # The scan keeps the config it was created with. The union rebinds it to the session that owns the views.
    lines = empty_table(spark, scan.schema).union(scan)
    downloads = views.publish_view(restore_downloads(lines), views.RESTORED_DOWNLOADS)
    if cache:
        # Unpersist first, since an earlier call may have left a stale cache of the same files.
        downloads.unpersist().persist()
    rejects = rejected_lines(lines)
    if rejects_dir is not None:
        rejects = overwrite_table(rejects, rejects_dir)
    return RestoredDump(downloads, views.publish_view(rejects, views.REJECTED_LINES))


def replay_throughput(
    spark: SparkSession,
    root: str,
    pattern: str = "*/*",
    *,
    grain: str = "ten_minutes",
    speed_filter: SpeedFilter = STANDARD_FILTER,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Compute the same totals and result views as the archive job from a text dump, caching the parsed rows."""
    dump = restore_dump(spark, root, pattern, cache=True, rejects_dir=rejects_dir)
    return publish_throughput(dump.downloads, grain=grain, speed_filter=speed_filter)


def _small_file_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` to pack many small files into each task, since a dump has files for every account and day.

    By default Spark lists each matching file in a separate task, and adds a 4 MB open cost per file when planning
    read partitions. The task overhead then outweighs the actual work. The maximum partition size is unchanged.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        ),
    }
    return clone_session(spark, settings)


def query_scan_text_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of each directory's first part file and its retries."""
    return read_dump(spark, as_dump(spark, data_dir), "*/part-00000*")


def query_restore_row_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the download table from all dump files, saving the rejected lines separately."""
    return restore_dump(
        spark, as_dump(spark, data_dir), rejects_dir=scratch_path(spark, "rejects")
    ).downloads


def query_replay_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute download speed per ten-minute slot from all dump files."""
    return replay_throughput(spark, as_dump(spark, data_dir))


def query_cached_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count and mean speed per account from a single cached read of the dump."""
    root = as_dump(spark, data_dir)
    downloads = restore_dump(spark, root, cache=True).downloads
    request_counts = downloads.groupBy("uid").agg(
        F.count("*").cast("double").alias("value")
    )
    mean_speeds = (
        get_measured_downloads(downloads, "uid")
        .groupBy("uid")
        .agg(F.avg("speed").alias("value"))
    )
    return request_counts.select(
        "uid", F.lit("requests").alias("measure"), "value"
    ).union(mean_speeds.select("uid", F.lit("mean_speed"), "value"))
