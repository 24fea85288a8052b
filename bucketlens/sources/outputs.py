"""Staged overwrites of job outputs, stored as plain directories that need no special reader.

A job writes to a hidden staging directory and commits it on success, so a failed run leaves the previous output
intact, and a job can read the output it overwrites. The library only deletes data written in the same run:
replaced output is backed up under ``OUTPUT/_replaced``, which readers skip. Concurrent writes to the same output
are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bucketlens.sources.filesystem import FileSystem

REPLACED_FOLDER = "_replaced"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    return (
        spark.range(0)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def overwrite_table(
    df: DataFrame,
    output_dir: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the whole table with ``df``, optionally partitioned by ``partition_by``, and read it back."""
    overwrite_prefix = f"{partition_by}=" if partition_by else "part-"
    with replacing(df.sparkSession, output_dir, overwrite_prefix) as staging_dir:
        df.write.save(staging_dir, file_format, partitionBy=partition_by)
    return _read_back(df, output_dir, file_format)


def overwrite_partitions(
    df: DataFrame, output_dir: str, partition_by: str
) -> DataFrame:
    """Overwrite only the partitions present in ``df``, and read the whole Parquet table back."""
    with replacing(df.sparkSession, output_dir) as staging_dir:
        df.write.parquet(staging_dir, partitionBy=partition_by)
    return _read_back(df, output_dir, "parquet")


@contextmanager
def replacing(
    spark: SparkSession, output_dir: str, prefix: str | None = None
) -> Iterator[str]:
    """Yield a staging path whose contents replace the same-named entries in ``output_dir`` on success.

    Existing entries whose names start with ``prefix`` are also moved to the backup. All others are left unchanged.
    """
    fs = FileSystem(spark, output_dir)
    with fs.temporary_folder(output_dir) as temp_dir:
        staging_dir = f"{temp_dir}/output"
        yield staging_dir
        staged = fs.children(staging_dir)
        backup_dir = (
            f"{output_dir}/{REPLACED_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        )
        superseded = [
            name
            for name in fs.children(output_dir)
            if name in staged or name.startswith(prefix or ())
        ]
        if superseded:
            fs.create_folder(backup_dir)
        for name in sorted({*staged, *superseded}):
            if name in superseded:
                fs.rename(f"{output_dir}/{name}", f"{backup_dir}/{name}")
            if name in staged:
                fs.rename(f"{staging_dir}/{name}", f"{output_dir}/{name}")


def _read_back(df: DataFrame, output_dir: str, file_format: str) -> DataFrame:
    spark = df.sparkSession
    if not FileSystem(spark, output_dir).children(output_dir):
        return empty_table(spark, df.schema)
    spark.catalog.refreshByPath(output_dir)
    return spark.read.load(output_dir, file_format, df.schema).select(df.columns)
