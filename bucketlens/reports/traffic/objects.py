"""Download traffic by object, key prefix and content type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketlens.functions.addresses import client_or_null
from bucketlens.functions.numbers import byte_sum, narrow_to_long, widen_to_decimal
from bucketlens.functions.times import utc_date
from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.operators.running import rank_rows
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.requests import (
    client,
    all_non_empty,
    is_served,
    share_of,
    select_timed_downloads,
)
from bucketlens.sources.scratch import materialize

STORAGE_CLASSES = {"standard": "0", "infrequent": "1"}


def top_objects(downloads: DataFrame, *, limit: int = 100) -> DataFrame:
    """Return each day's most downloaded objects, with their distinct client count and previous-day rank.

    Each task emits only its top rows, which avoids a full sort per day. The previous-day rank is computed by
    counting the objects ranked higher on that day, and is reported even if it falls outside ``limit``.
    """
    rank_key = F.struct((-F.col("requests")).alias("rarity"), "uid", "key")
    daily_counts = materialize(
        select_timed_downloads(downloads.filter(is_served()), "uid", "key", client())
        .filter(all_non_empty("uid", "key"))
        .groupBy(utc_date(F.col("time")).alias("day"), "uid", "key")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct(client_or_null(F.col("client"))).alias("clients"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("requests"), "uid", "key")
    )
    daily_top = materialize(
        daily_counts.withColumn("position", rank).filter(F.col("position") <= limit)
    )

    join_keys = ["day", "uid", "key"]
    prev_day_keys = daily_top.select(F.date_sub("day", 1).alias("day"), "uid", "key")
    prev_rank_keys = materialize(
        lookup_join(daily_counts, prev_day_keys, join_keys, "semi").select(
            "day", rank_key.alias("was")
        )
    )
    prev_ranks = (
        lookup_join(
            daily_counts,
            prev_rank_keys.groupBy("day").agg(F.collect_list("was").alias("was")),
            ["day"],
        )
        .withColumn("was", F.explode("was"))
        .filter(rank_key <= F.col("was"))
        .groupBy(F.date_add("day", 1).alias("day"), "was.uid", "was.key")
        .agg(F.count("*").alias("previous_position"))
    )
    return daily_top.join(prev_ranks, join_keys, "left").select(
        "day", "position", "uid", "key", "requests", "clients", "previous_position"
    )


def object_traffic_concentration(downloads: DataFrame) -> DataFrame:
    """Rank all objects by popularity, with cumulative bytes (the cache size needed) and cumulative request share."""
    objects = materialize(
        select_with_pushdown_barrier(
            downloads.filter(is_served()), "uid", "key", "fsize"
        )
        .filter(all_non_empty("uid", "key") & (F.col("fsize") > 0))
        .groupBy("uid", "key")
        .agg(F.count("*").alias("requests"), F.max("fsize").alias("fsize"))
    )
    order_by = [F.desc("requests"), "fsize", "uid", "key"]
    ranked = rank_rows(
        objects,
        [],
        order_by,
        cumulative_bytes=widen_to_decimal(F.col("fsize")),
        served=F.col("requests"),
    )
    share = F.col("served") / objects.agg(F.sum("requests")).scalar()
    cumulative_columns = {
        "cumulative_bytes": narrow_to_long(F.col("cumulative_bytes")),
        "cumulative_share": share,
    }
    return ranked.withColumns(cumulative_columns).drop("served")


def key_prefix_traffic(downloads: DataFrame) -> DataFrame:
    """Aggregate requests, objects and object bytes per account and key prefix, including the root ``''``.

    Requests are pre-aggregated by object before exploding to one row per prefix depth.
    """
    objects = (
        select_with_pushdown_barrier(
            downloads.filter(is_served()), "uid", "key", "fsize"
        )
        .filter(all_non_empty("uid", "key"))
        .groupBy("uid", "key")
        .agg(
            F.count("*").alias("count"),
            F.max(F.greatest("fsize", F.lit(0))).alias("bytes"),
        )
    )
    max_depth = F.length("key") - F.length(F.replace("key", F.lit("/")))
    folder_path = F.call_function(
        "substring_index", F.col("key"), F.lit("/"), F.col("depth")
    )
    prefix = F.when(F.col("depth") == 0, "").otherwise(
        F.concat(folder_path, F.lit("/"))
    )
    return (
        objects.withColumn("depth", F.explode(F.sequence(F.lit(0), max_depth)))
        .groupBy("uid", prefix.alias("prefix"), "depth")
        .agg(
            F.sum("count").alias("requests"),
            F.count("*").alias("objects"),
            byte_sum(F.col("bytes")).alias("object_bytes"),
        )
    )


def content_type_mix(downloads: DataFrame) -> DataFrame:
    """Summarize served downloads per media type: counts by storage class, CDN share and mean object size."""
    media_type = F.replace(F.substring_index("content_type", ";", 1), F.lit("\\"))
    served = select_with_pushdown_barrier(
        downloads.filter(is_served()),
        F.lower(F.trim(media_type)).alias("media_type"),
        "file_type",
        "x_from_cdn",
        "fsize",
    )
    file_type = F.col("file_type")
    size = F.col("fsize")
    return served.groupBy("media_type").agg(
        F.count("*").alias("requests"),
        *[
            F.count_if(file_type == code).alias(f"{name}_requests")
            for name, code in STORAGE_CLASSES.items()
        ],
        F.count_if(~file_type.isin(*STORAGE_CLASSES.values())).alias("other_requests"),
        share_of(all_non_empty("x_from_cdn")).alias("cdn_share"),
        F.avg(F.when(size > 0, size)).alias("mean_fsize"),
    )


def query_top_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most downloaded objects per day."""
    return top_objects(read_downloads(spark, data_dir))


def query_object_traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all objects ranked by popularity, with cumulative bytes and request share."""
    return object_traffic_concentration(read_downloads(spark, data_dir))


def query_key_prefix_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's downloads rolled up by key prefix."""
    return key_prefix_traffic(read_downloads(spark, data_dir))


def query_content_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return download counts by media type and storage class."""
    return content_type_mix(read_downloads(spark, data_dir))
