"""Bucket write activity and linked accounts, derived from successful uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketlens.functions.times import utc_date
from bucketlens.operators.components import label_components
from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.plans.parsing import read_uploads
from bucketlens.plans.requests import all_non_empty, get_object_writes
from bucketlens.schemas import UPLOAD
from bucketlens.sources.scratch import materialize


def bucket_daily_writes(uploads: DataFrame) -> DataFrame:
    """Count distinct writes, new objects, overwrites and cumulative objects per bucket and UTC day.

    Both windows have one row per day in each partition, so hot objects and hot buckets do not cause skew.
    """
    first_write_day = F.min("day").over(Window.partitionBy("bucket", "key"))
    return (
        get_object_writes(
            uploads, *[name for name in UPLOAD.names if name not in ("bucket", "key")]
        )
        .distinct()
        .groupBy("bucket", "key", utc_date(F.col("time")).alias("day"))
        .count()
        .withColumn("is_new", F.col("day") == first_write_day)
        .groupBy("bucket", "day")
        .agg(F.sum("count").alias("writes"), F.count_if("is_new").alias("new_objects"))
        .withColumn("overwrites", F.col("writes") - F.col("new_objects"))
        .withColumn(
            "total_objects",
            F.sum("new_objects").over(Window.partitionBy("bucket").orderBy("day")),
        )
    )


def linked_accounts(uploads: DataFrame) -> DataFrame:
    """Find connected components of accounts linked, directly or transitively, by shared upload IP addresses.

    Each IP address links its accounts to a single anchor account (the minimum ``uid``), so the edge count is
    linear rather than quadratic in the number of accounts. Each address is counted once, under its anchor.
    """
    account_ips = materialize(
        select_with_pushdown_barrier(
            uploads.filter(F.col("respcode") == 200), "uid", "x_real_ip"
        )
        .filter(all_non_empty("uid", "x_real_ip"))
        .distinct()
    )
    anchors = account_ips.groupBy("x_real_ip").agg(F.min("uid").alias("peer"))
    edges = materialize(
        lookup_join(account_ips, anchors, ["x_real_ip"]).select(
            F.col("uid").alias("node"), "peer"
        )
    )
    nodes = edges.groupBy("node").agg(
        F.count_if(F.col("node") == F.col("peer")).alias("anchored")
    )
    labeled_nodes = materialize(label_components(nodes, edges))
    component_stats = labeled_nodes.groupBy("component").agg(
        F.min("node").alias("group_uid"),
        F.count("*").alias("group_accounts"),
        F.sum("anchored").alias("group_addresses"),
    )
    return lookup_join(labeled_nodes, component_stats, ["component"]).select(
        F.col("node").alias("uid"), "group_uid", "group_accounts", "group_addresses"
    )


def query_bucket_daily_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily write counts and object growth per bucket."""
    return bucket_daily_writes(read_uploads(spark, data_dir))


def query_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts linked by shared upload IP addresses."""
    return linked_accounts(read_uploads(spark, data_dir))
