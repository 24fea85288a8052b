"""The log archive: Parquet files under ``ROOT/export-parquet/date=YYYY-MM-DD/hour=HH``."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bucketlens.operators.hot_keys import HotKeys
from bucketlens.schemas import PARTITION_COLUMNS, RAW_LOG, RECORD
from bucketlens.session import DISK_BACKED_STATE, clone_session, get_shuffle_partitions
from bucketlens.sources.filesystem import FileSystem
from bucketlens.sources.grouping import is_clustered_by
from bucketlens.sources.hours import HourRange
from bucketlens.sources.outputs import empty_table, replacing

DATA_FOLDER = "export-parquet"

# Marker file that identifies an archive as job output, which a rerun may overwrite.
_DERIVED_MARKER = "_derived"

#: An hourly partition with at most this many rows is never split across files.
MIN_FILE_ROWS = 25_000

# Shards are hash-partitioned, so several small shards per task balance better than one large one.
_SHARDS_PER_TASK = 8


def read_archive(
    spark: SparkSession,
    root: str,
    hours: HourRange | None = None,
    *,
    schema: StructType | None = RAW_LOG,
) -> DataFrame:
    """Read the partitions in ``hours``, or the whole archive, including the ``date`` and ``hour`` columns.

    Rows are selected by partition, not event time, and missing partitions are ignored. Hours outside the range
    are pruned and dates outside it are never listed, so the cost does not grow with the archive's history.
    ``schema=None`` merges the schemas of the files instead, which requires reading every footer in the range.
    Extra columns then follow the raw log columns in name order, and are null for files that lack them.
    """
    fs = FileSystem(spark, root)
    base = _resolve_data_folder(fs, root)
    days = [
        day
        for day in _list_partition_values(fs, base, "date")
        if hours is None or hours.touches(day)
    ]
    if schema is None:
        return _read_all_columns(
            spark,
            base,
            [
                path
                for day in days
                for path in _list_hour_partitions(fs, base, day, hours)
            ],
        )
    df = _read_days(spark, base, days, schema)
    return df if hours is None else df.filter(hours.holds_folder())


def read_archive_dates(
    spark: SparkSession, root: str, dates: Iterable[date]
) -> DataFrame:
    """Read the partitions for ``dates``, which need not be consecutive. Missing dates are ignored."""
    existing_dates = sorted(set(dates) & set(list_archive_dates(spark, root)))
    return _read_days(
        spark,
        _resolve_data_folder(FileSystem(spark, root), root),
        list(map(str, existing_dates)),
        RAW_LOG,
    )


def stream_archive(
    spark: SparkSession,
    root: str,
    *,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Read the archive as a stream that processes files in arrival order.

    The stream runs in a cloned session with a disk-backed state store. Every state partition writes files in
    every micro-batch, so jobs with few keys benefit from setting ``state_partitions`` below the session default.
    """
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or get_shuffle_partitions(spark)
        )
    }
    session = clone_session(spark, DISK_BACKED_STATE | shuffle_settings)
    # By default Spark silently skips a file that is a week older than the newest one, such as a backfill.
    reader = session.readStream.schema(RAW_LOG).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_resolve_data_folder(FileSystem(spark, root), root))


def append_to_archive(
    log: DataFrame,
    root: str,
    *,
    source: DataFrame | None = None,
    temporary: bool = False,
) -> None:
    """Append ``log`` to the archive, partitioned by ``date`` and ``hour``.

    A large log already clustered by hour is written without a shuffle. Otherwise it is rebalanced: low-volume
    hours get one file each, and skewed hours are split across tasks. If ``log`` is expensive to compute, pass its
    upstream ``source``: skew is then measured there, and ``log`` is always shuffled. A ``temporary`` archive allows
    more files per hour, so a large log can skip the shuffle even if it is not clustered by hour.
    """
    if source is None and is_clustered_by(
        log, PARTITION_COLUMNS.names, temporary=temporary
    ):
        output_df = log.withColumn("hour", _padded_hour())
    else:
        output_df = _rebalance_by_hour(log, log if source is None else source)
    output_df.write.partitionBy(PARTITION_COLUMNS.names).mode("append").parquet(
        f"{root}/{DATA_FOLDER}"
    )


def replace_archive(
    log: DataFrame, root: str, *, source: DataFrame | None = None
) -> None:
    """Overwrite the derived archive at ``root`` with ``log``. Raise ``ValueError`` if it holds source logs."""
    fs = FileSystem(log.sparkSession, root)
    marker = f"{DATA_FOLDER}/{_DERIVED_MARKER}"
    if fs.exists(f"{root}/{DATA_FOLDER}") and not fs.exists(f"{root}/{marker}"):
        raise ValueError(
            f"{root} holds a delivered archive; choose another folder for the output"
        )
    with replacing(log.sparkSession, root) as staging_dir:
        append_to_archive(log, staging_dir, source=source)
        fs.create_bytes(f"{staging_dir}/{marker}", b"")


def list_archive_dates(spark: SparkSession, root: str) -> list[date]:
    """Return the archive's partition dates in ascending order."""
    fs = FileSystem(spark, root)
    return [
        date.fromisoformat(value)
        for value in _list_partition_values(fs, _resolve_data_folder(fs, root), "date")
    ]


def list_archive_files(spark: SparkSession, root: str) -> list[str]:
    """Return the archive's file paths, oldest partition first."""
    fs = FileSystem(spark, root)
    base = _resolve_data_folder(fs, root)
    folders = [
        path
        for day in _list_partition_values(fs, base, "date")
        for path in _list_hour_partitions(fs, base, day, None)
    ]
    return [f"{folder}/{name}" for folder in folders for name in fs.children(folder)]


def get_full_hour_range(spark: SparkSession, *roots: str) -> HourRange:
    """Return the range spanning all hourly partitions of the archives, or the default range if there are none."""
    hours = []
    for root in roots:
        fs = FileSystem(spark, root)
        dates = list_archive_dates(spark, root)
        for day in dates[:1] + dates[-1:]:
            hour_values = _list_partition_values(
                fs, f"{_resolve_data_folder(fs, root)}/date={day}", "hour"
            ) or ["00"]
            hours += [datetime.combine(day, time(int(hour))) for hour in hour_values]
    return HourRange(min(hours), max(hours)) if hours else HourRange.parse()


def _rebalance_by_hour(log: DataFrame, source: DataFrame) -> DataFrame:
    num_shards = get_shuffle_partitions(log.sparkSession) * _SHARDS_PER_TASK
    skewed_hours = HotKeys.of(
        source, PARTITION_COLUMNS.names, one_in=num_shards, min_rows=MIN_FILE_ROWS
    )
    # Salting with the input partition ID spreads duplicate records and is stable across task retries.
    shard = F.pmod(F.xxhash64("timestamp", F.spark_partition_id()), F.col("_shards"))
    return (
        skewed_hours.with_shard_count(log, "_shards")
        .withColumns({"_shard": shard, "hour": _padded_hour()})
        .hint("rebalance", *PARTITION_COLUMNS.names, "_shard")
        .select(log.columns)
    )


def _padded_hour() -> Column:
    return F.lpad(F.col("hour").cast("string"), 2, "0")


def _read_days(
    spark: SparkSession, base: str, days: list[str], schema: StructType
) -> DataFrame:
    if not days:
        return empty_table(spark, schema)
    folders = [f"{base}/date={day}" for day in days]
    return spark.read.load(folders, "parquet", schema, basePath=base).select(
        schema.names
    )


def _read_all_columns(spark: SparkSession, base: str, folders: list[str]) -> DataFrame:
    if not any(map(FileSystem(spark, base).children, folders)):
        return empty_table(spark, RAW_LOG)
    df = spark.read.load(folders, "parquet", basePath=base, mergeSchema=True)
    extra_cols = [
        f"`{name.replace('`', '``')}`"
        for name in sorted(set(df.columns) - set(RAW_LOG.names))
    ]
    partition_cols = [
        F.col(field.name).cast(field.dataType) for field in PARTITION_COLUMNS
    ]
    return df.select(
        *[name for name in RECORD.names if name in df.columns],
        *extra_cols,
        *partition_cols,
    )


def _list_hour_partitions(
    fs: FileSystem, base: str, day: str, hours: HourRange | None
) -> list[str]:
    hour_values = _list_partition_values(fs, f"{base}/date={day}", "hour")
    return [
        f"{base}/date={day}/hour={hour}"
        for hour in hour_values
        if hours is None or hours.holds(day, hour)
    ]


def _resolve_data_folder(fs: FileSystem, root: str) -> str:
    folder = f"{root.rstrip('/')}/{DATA_FOLDER}"
    if not fs.exists(folder):
        raise FileNotFoundError(f"no log archive at {folder}")
    return folder


def _list_partition_values(fs: FileSystem, parent: str, column: str) -> list[str]:
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in fs.children(parent)
        if name.startswith(prefix)
    ]
