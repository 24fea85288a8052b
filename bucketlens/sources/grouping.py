"""Heuristic for deciding whether a partitioned write can skip the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables up to this size are cheap to shuffle, which also spreads their many small file writes across all cores.
_SMALL_TABLE_ROWS = 100_000

# File budget for a write without a shuffle: _FILES_PER_KEY per key, plus one per _ROWS_PER_FILE rows.
_FILES_PER_KEY, _ROWS_PER_FILE = 2, 10_000

# A temporary copy is read only a few times, so allow smaller files to avoid a shuffle of about 4x its size.
_ROWS_PER_TEMPORARY_FILE = 1_000


def is_clustered_by(
    df: DataFrame, keys: Sequence[str], *, temporary: bool = False
) -> bool:
    """Return whether ``df`` is large and one file per partition and key would not produce too many small files.

    This is true of a log stored in key order. For a ``temporary`` copy any order qualifies, unless partitions have
    only a few rows per key. Only ``keys`` are scanned, and the answer affects performance, never correctness.
    """
    files_df = (
        df.select(*keys, F.spark_partition_id().alias("_partition"))
        .groupBy(*keys, "_partition")
        .count()
    )
    key_stats_df = files_df.groupBy(*keys).agg(
        F.count("*").alias("_files"), F.sum("count").alias("_rows")
    )
    key_count, file_count, row_count = key_stats_df.agg(
        F.count("*"), F.sum("_files"), F.sum("_rows")
    ).first()
    rows_per_file = _ROWS_PER_TEMPORARY_FILE if temporary else _ROWS_PER_FILE
    return (
        (row_count or 0) > _SMALL_TABLE_ROWS
        and file_count <= key_count * _FILES_PER_KEY + row_count / rows_per_file
    )
