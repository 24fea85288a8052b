"""Export parsed downloads so that downstream analyses can skip header parsing.

Neither export requires a shuffle: each task writes the rows it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.numbers import byte_sum
from bucketlens.functions.row_text import format_row
from bucketlens.plans.parsing import read_downloads
from bucketlens.schemas import DOWNLOAD
from bucketlens.sources.outputs import overwrite_partitions, overwrite_table
from bucketlens.sources.scratch import scratch_path


def export_parsed_log(downloads: DataFrame, output_dir: str) -> DataFrame:
    """Write the 16 parsed columns as Parquet, partitioned by archive date, and return an output manifest.

    Re-exporting a date overwrites only that partition. The manifest has one row per date and account, and
    is computed from the written files so that it reflects what readers will see.
    """
    return (
        overwrite_partitions(
            downloads.select(*DOWNLOAD.names, "date"), output_dir, "date"
        )
        .groupBy("date", "uid")
        .agg(
            F.count("*").alias("row_count"),
            byte_sum(F.zeroifnull("fsize")).alias("fsize_sum"),
            F.min("datetime").alias("first_datetime"),
            F.max("datetime").alias("last_datetime"),
        )
    )


def export_row_text(downloads: DataFrame, output_dir: str) -> DataFrame:
    """Write downloads as ``Row(...)`` text, partitioned by archive date, and return the lines read back.

    The replay job accepts ``output_dir`` as a dump root. A rerun overwrites all previous output.
    """
    return overwrite_table(
        downloads.select("date", format_row(DOWNLOAD).alias("value")),
        output_dir,
        "date",
        "text",
    )


def query_export_parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all parsed downloads as Parquet and return the manifest."""
    return export_parsed_log(
        read_downloads(spark, data_dir), scratch_path(spark, "parsed")
    )


def query_export_row_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all parsed downloads as ``Row(...)`` text and return the lines."""
    return export_row_text(
        read_downloads(spark, data_dir), scratch_path(spark, "printed")
    )
