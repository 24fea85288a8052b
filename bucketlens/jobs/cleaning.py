"""Jobs that write a deduplicated or validated copy of a raw log without modifying the source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.numbers import object_size
from bucketlens.functions.times import (
    event_time,
    partition_start_time,
    utc_date,
    utc_hour,
)
from bucketlens.schemas import RAW_LOG, RECORD
from bucketlens.sources.archive import read_archive, replace_archive
from bucketlens.sources.extract import read_table, table_path
from bucketlens.sources.outputs import overwrite_table
from bucketlens.sources.scratch import scratch_path


@dataclass(frozen=True)
class ValidatedLog:
    """A log split into ``clean`` rows and ``quarantined`` rows with their failure ``reasons``."""

    clean: DataFrame
    quarantined: DataFrame


def deduplicate_archive(log: DataFrame, output_root: str) -> DataFrame:
    """Write and return a deduplicated archive, keeping each record in its earliest hourly partition.

    ``copies`` is the number of times a record was delivered. Partial aggregation merges duplicates before
    the shuffle, so heavily duplicated records are cheap to process. A rerun overwrites the previous output.
    """
    records = log.groupBy(RECORD.names).agg(
        F.min(partition_start_time()).alias("filed"), F.count("*").alias("copies")
    )
    partition_start = F.col("filed")
    deduplicated = records.select(
        *RECORD.names,
        utc_date(partition_start).alias("date"),
        utc_hour(partition_start).alias("hour"),
        "copies",
    )
    replace_archive(deduplicated, output_root, source=log)
    return read_archive(log.sparkSession, output_root, schema=deduplicated.schema)


def quarantine_downloads(download_log: DataFrame, output_dir: str) -> ValidatedLog:
    """Split raw downloads into clean rows and quarantined rows that would distort the speed analysis.

    Both outputs come from a single write, as the ``verdict=clean`` and ``verdict=quarantined`` partitions,
    so the log is scanned once and they always belong to the same run.
    """
    missing_columns = [
        name for name in RAW_LOG.names if name not in download_log.columns
    ]
    if missing_columns:
        raise ValueError(f"not a raw log: it lacks {', '.join(missing_columns)}")
    reasons = F.concat_ws(
        ",", *[F.when(failed, name) for name, failed in _validation_failures().items()]
    )
    validated = download_log.select(
        *RAW_LOG.names, reasons.alias("reasons")
    ).withColumn(
        "verdict", F.when(F.col("reasons") == "", "clean").otherwise("quarantined")
    )
    table = overwrite_table(validated, output_dir, "verdict")
    is_clean = F.col("verdict") == "clean"
    return ValidatedLog(
        table.filter(is_clean).select(RAW_LOG.names),
        table.filter(~is_clean).drop("verdict"),
    )


def _validation_failures() -> dict[str, Column]:
    rules = {
        "bad_time": event_time(F.col("timestamp")).isNotNull(),
        "bad_size": object_size(F.col("respheader")) >= 0,
        "bad_duration": F.col("resptime") > 0,
        "bad_header": _is_brace_enclosed(F.col("reqheader"))
        & _is_brace_enclosed(F.col("respheader")),
    }
    return {
        name: ~F.coalesce(is_valid, F.lit(False)) for name, is_valid in rules.items()
    }


def _is_brace_enclosed(header: Column) -> Column:
    return header.startswith("{") & header.endswith("}")


def query_archive_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated download archive."""
    return deduplicate_archive(
        read_table(spark, data_dir, "download_log"), scratch_path(spark, "distinct")
    )


def query_download_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw downloads and return the quarantined rows with their failure reasons."""
    # Infer the schema from the file, because an explicit schema would fill missing columns with nulls.
    download_log = spark.read.parquet(table_path(data_dir, "download_log"))
    return quarantine_downloads(
        download_log, scratch_path(spark, "validated")
    ).quarantined
