"""Jobs that load an hour range from an archive and register each stage as a SQL view.

All jobs are lazy: registering a view does not read any rows.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bucketlens.jobs.replay import restore_dump
from bucketlens.plans import views
from bucketlens.plans.parsing import parse_downloads, parse_uploads
from bucketlens.plans.throughput import STANDARD_FILTER, SpeedFilter, publish_throughput
from bucketlens.sources.archive import read_archive, get_full_hour_range
from bucketlens.sources.extract import as_archive, as_dump, as_evolving_archive
from bucketlens.sources.hours import HourRange

#: Total downloads, uploads, measured downloads and mean speed per ten-minute slot, from the registered views.
SLOT_OVERVIEW_SQL = """
SELECT datetime,
       sum(downloads) AS downloads,
       sum(uploads) AS uploads,
       sum(measured) AS measured,
       try_divide(sum(speed), sum(measured)) AS mean_speed
FROM (
    SELECT left(timestamp, 15), 1, 0, 0, NULL FROM log
    UNION ALL SELECT left(timestamp, 15), 0, 1, 0, NULL FROM parsed_up_log
    UNION ALL SELECT datetime, 0, 0, count, NULL FROM result_timecount
    UNION ALL SELECT datetime, 0, 0, 0, speed FROM result_speedsum
) AS stages (datetime, downloads, uploads, measured, speed)
WHERE datetime IS NOT NULL
GROUP BY datetime
"""

#: Request counts by account and status. ``{view}`` is the name of the parsed view to query.
STATUS_OVERVIEW_SQL = """
SELECT '{view}' AS view_name, uid, respcode, count(*) AS requests, avg(resptime) AS mean_resptime
FROM {view}
GROUP BY uid, respcode
"""


def load_hour_range(
    spark: SparkSession,
    root: str,
    date_from: date | str | None = None,
    hour_from: int | str = 0,
    date_to: date | str | None = None,
    hour_to: int | str | None = None,
) -> DataFrame:
    """Load the raw log for an hour range and register it as a view. See ``HourRange.parse`` for defaults."""
    return load_log(
        spark, root, HourRange.parse(date_from, hour_from, date_to, hour_to)
    )


def load_log(spark: SparkSession, root: str, hours: HourRange) -> DataFrame:
    """Load the raw log for ``hours`` from the archive at ``root`` and register it as a view."""
    return views.publish_view(read_archive(spark, root, hours), views.RAW_LOG)


def load_evolving_archive(
    spark: SparkSession, root: str, hours: HourRange
) -> DataFrame:
    """Load the raw log for ``hours`` with schema merging and register it as a view.

    Services add and drop columns over time; columns missing from a file are read as null.
    """
    return views.publish_view(
        read_archive(spark, root, hours, schema=None), views.RAW_LOG
    )


def download_throughput(
    spark: SparkSession,
    root: str,
    hours: HourRange,
    *,
    grain: str = "ten_minutes",
    speed_filter: SpeedFilter = STANDARD_FILTER,
    zone: str = "UTC",
) -> DataFrame:
    """Compute the sum, count and mean of speeds per time slot from the download archive.

    Registers the raw log, parsed downloads and three result views. The returned plan has a single scan
    that prunes the request header column, and one small shuffle.
    """
    downloads = views.publish_view(
        parse_downloads(load_log(spark, root, hours), zone=zone), views.DOWNLOADS
    )
    return publish_throughput(downloads, grain=grain, speed_filter=speed_filter)


def upload_table(spark: SparkSession, root: str, hours: HourRange) -> DataFrame:
    """Parse the upload archive and register views for the parsed uploads and the raw log."""
    return views.publish_view(
        parse_uploads(load_log(spark, root, hours)), views.UPLOADS
    )


def sql_over_views(
    spark: SparkSession,
    sql: str,
    download_root: str | None = None,
    upload_root: str | None = None,
    hours: HourRange | None = None,
    *,
    dump_root: str | None = None,
    pattern: str = "*/*",
    all_columns: bool = False,
) -> DataFrame:
    """Register views for any combination of the download archive, upload archive and dump, then run ``sql``.

    Only the given sources are read; views for the others are dropped. On view name conflicts, the download
    archive takes precedence over uploads for ``log`` and over the dump for the result views. If ``hours`` is
    omitted, archives are read in full. With ``all_columns``, ``log`` uses the merged schema of its files.
    """
    roots = [root for root in (download_root, upload_root) if root]
    if not roots and not dump_root:
        raise ValueError("name a download archive, an upload archive or a dump")
    hours = hours or get_full_hour_range(spark, *roots)
    views.drop_all_views(spark)
    if dump_root:
        publish_throughput(restore_dump(spark, dump_root, pattern).downloads)
    if upload_root:
        upload_table(spark, upload_root, hours)
    if download_root:
        download_throughput(spark, download_root, hours)
    if roots and all_columns:
        load_evolving_archive(spark, roots[0], hours)
    return spark.sql(sql)


def query_scan_hourly_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all hourly partitions of the download archive."""
    return read_archive(spark, as_archive(spark, data_dir, "download_log"))


def query_scan_hour_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upload archive using an explicit range from its first to its last hour."""
    root = as_archive(spark, data_dir, "upload_log")
    return read_archive(spark, root, get_full_hour_range(spark, root))


def query_load_hour_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the download archive for an hour range spanning the 2024 leap day."""
    root = as_archive(spark, data_dir, "download_log")
    return load_hour_range(spark, root, "2024-02-27", 22, "2024-03-01", 1)


def query_download_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute download speed per ten-minute slot over the full archive."""
    root = as_archive(spark, data_dir, "download_log")
    return download_throughput(spark, root, get_full_hour_range(spark, root))


def query_upload_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full upload archive."""
    root = as_archive(spark, data_dir, "upload_log")
    return upload_table(spark, root, get_full_hour_range(spark, root))


def query_sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the registered views for download counts, upload counts and speed per ten-minute slot."""
    roots = as_archive(spark, data_dir, "download_log"), as_archive(
        spark, data_dir, "upload_log"
    )
    return sql_over_views(
        spark, SLOT_OVERVIEW_SQL, *roots, get_full_hour_range(spark, *roots)
    )


def query_sql_over_one_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by account and status for each archive and the dump separately, then union the results."""
    sources = {
        views.DOWNLOADS: {"download_root": as_archive(spark, data_dir, "download_log")},
        views.UPLOADS: {"upload_root": as_archive(spark, data_dir, "upload_log")},
        views.RESTORED_DOWNLOADS: {"dump_root": as_dump(spark, data_dir)},
    }
    results = [
        sql_over_views(spark, STATUS_OVERVIEW_SQL.format(view=view), **sources[view])
        for view in sources
    ]
    return reduce(DataFrame.union, results)


def query_load_evolving_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a second region's download archive, whose schema evolved over time."""
    root = as_evolving_archive(spark, data_dir, "regional_log")
    return load_evolving_archive(spark, root, get_full_hour_range(spark, root))
