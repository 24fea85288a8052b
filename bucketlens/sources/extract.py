"""Read extracts: directories with one Parquet table per input, exported from the service for analysis.

Every ``query_*`` function in the library takes an extract directory. For jobs that read files rather than
tables, the rows are copied unchanged into the required layout in shared scratch space. The copy is cached per
application and rebuilt only if the table changes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens import schemas
from bucketlens.functions.times import partition_start_time
from bucketlens.session import clone_session
from bucketlens.sources.archive import append_to_archive, list_archive_files
from bucketlens.sources.dump import write_dump
from bucketlens.sources.filesystem import FileSystem
from bucketlens.sources.scratch import scratch_path, get_checkpoint_dir

TABLES = {
    "download_log": schemas.RAW_LOG,
    "upload_log": schemas.RAW_LOG,
    "download_dump": schemas.DUMP_LINE,
    "bucket_domains": schemas.BUCKET_DOMAIN,
    "ip_networks": schemas.IP_NETWORK,
}

# Logs are about 10x larger in memory than on disk, so sorting a default-sized partition spills.
# Use small partitions, and let tasks that cover few hours skip the sort by keeping a writer open per hour.
_COPY_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Each task writes one file per hour in its input, so larger input partitions produce fewer, larger files.
_ARCHIVE_SETTINGS = _COPY_SETTINGS | {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}

_layout_cache: dict[tuple, str] = {}
_layout_cache_lock = Lock()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an extract table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the extract in ``data_dir``, inferring the schema if it is not in ``TABLES``."""
    return spark.read.load(table_path(data_dir, name), "parquet", TABLES.get(name))


def as_archive(spark: SparkSession, data_dir: str, name: str) -> str:
    """Copy the raw log ``name`` to an archive partitioned by date and hour, and return its root."""
    return _get_or_create_layout(spark, data_dir, name, _append_copy)


def as_delivered_archive(spark: SparkSession, data_dir: str, name: str) -> str:
    """Like ``as_archive``, but files stream in hour order if the file system supports setting modification times."""
    return _get_or_create_layout(spark, data_dir, name, _append_in_delivery_order)


def as_evolving_archive(spark: SparkSession, data_dir: str, name: str) -> str:
    """Like ``as_archive``, but with schema evolution: each hour omits the extra columns not logged at the time."""
    return _get_or_create_layout(spark, data_dir, name, _append_columns_in_use)


def as_dump(spark: SparkSession, data_dir: str) -> str:
    """Write the ``download_dump`` table as text files and return their root."""
    return _get_or_create_layout(
        spark, data_dir, "download_dump", write_dump, _COPY_SETTINGS
    )


def _get_or_create_layout(
    spark: SparkSession,
    data_dir: str,
    name: str,
    write_fn: Callable[[DataFrame, str], None],
    settings: Mapping[str, str] = _ARCHIVE_SETTINGS,
) -> str:
    source_path = table_path(data_dir, name)
    cache_key = (
        get_checkpoint_dir(spark),
        write_fn,
        source_path,
        FileSystem(spark, source_path).fingerprint(source_path),
    )
    with _layout_cache_lock:
        root = _layout_cache.get(cache_key)
        if root is None or not FileSystem(spark, root).exists(root):
            root = scratch_path(spark, name)
            write_fn(read_table(clone_session(spark, settings), data_dir, name), root)
            _layout_cache[cache_key] = root
    return root


def _append_copy(log: DataFrame, root: str) -> None:
    append_to_archive(log, root, temporary=True)


def _append_in_delivery_order(log: DataFrame, root: str) -> None:
    """Append all dates in one write, then set modification times so that streams read the files in hour order."""
    _append_copy(log, root)
    FileSystem(log.sparkSession, root).stamp_in_order(
        list_archive_files(log.sparkSession, root)
    )


def _append_columns_in_use(log: DataFrame, root: str) -> None:
    """Append once per set of populated columns. Each hour drops the extra columns populated only in other hours."""
    extra_cols = [name for name in log.columns if name not in schemas.RAW_LOG.names]
    hours_by_cols = defaultdict(list)
    for hour, *counts in (
        log.groupBy(partition_start_time())
        .agg(*map(F.count, [*extra_cols, "*"]))
        .collect()
    ):
        hours_by_cols[
            frozenset(name for name, count in zip(extra_cols, counts) if count)
        ].append(hour)
    populated_cols = frozenset().union(*hours_by_cols)
    dfs = [
        log.filter(partition_start_time().isin(hours)).drop(*populated_cols - cols)
        for cols, hours in hours_by_cols.items()
    ]
    for df in dfs or [log]:
        _append_copy(df, root)
