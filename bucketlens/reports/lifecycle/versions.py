"""Object version history inferred from the download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.operators.runs import compute_state_runs
from bucketlens.plans.enrichment import get_object_reads
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.requests import all_non_empty
from bucketlens.sources.extract import read_table


def object_version_history(downloads: DataFrame, domains: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of object size and storage class. The latest version has a null ``valid_to``."""
    state_columns = ["fsize", "file_type"]
    reads = get_object_reads(downloads, domains, *state_columns).filter(
        all_non_empty("file_type") & (F.col("fsize") > 0)
    )
    return compute_state_runs(
        reads, ["bucket", "key"], ties=state_columns, state=state_columns
    ).select(
        "bucket",
        "key",
        F.col("run").alias("version"),
        *state_columns,
        F.col("start_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("events").alias("requests"),
    )


def query_object_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and storage class history of each object."""
    domains = read_table(spark, data_dir, "bucket_domains")
    return object_version_history(read_downloads(spark, data_dir), domains)
