"""Request breakdowns by user agent and proxy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.addresses import client_or_null
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.plans.parsing import read_downloads, read_uploads
from bucketlens.plans.requests import union_logs, is_failure, is_server_error, share_of


def user_agent_breakdown(downloads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Aggregate requests, accounts and failure rate by product and version to find faulty or outdated releases."""
    user_agents = select_with_pushdown_barrier(
        union_logs(downloads, uploads, "user_agent", "uid", "respcode"),
        "log_name",
        F.split(F.substring_index(F.trim("user_agent"), " ", 1), "/", 2).alias(
            "release"
        ),
        "uid",
        "respcode",
    )
    product = F.lower(F.replace(F.get("release", 0), F.lit("\\")))
    version = F.coalesce(F.get("release", 1), F.lit(""))
    return user_agents.groupBy(
        "log_name", product.alias("product"), version.alias("version")
    ).agg(
        F.count("*").alias("requests"),
        F.count_distinct(F.nullif("uid", F.lit(""))).alias("accounts"),
        share_of(is_failure()).alias("failure_rate"),
    )


def forwarding_relays(downloads: DataFrame) -> DataFrame:
    """Count requests, clients, server errors and forwarding loops per proxy or CDN node in X-Forwarded-For.

    Each relay's first and last hop positions are computed within the row, so a request is counted once per
    relay without a request ID or an extra shuffle.
    """
    addresses = F.transform(
        F.split("x_forward_ip", ","), lambda address: F.trim(address)
    )
    chains = select_with_pushdown_barrier(
        downloads, addresses.alias("entries"), "respcode"
    ).select(
        F.col("entries")[0].alias("client"),
        F.slice("entries", 2, F.size("entries")).alias("relays"),
        "respcode",
    )
    relay = F.col("relay")
    hops = (
        chains.withColumn(
            "relay", F.explode(F.array_remove(F.array_distinct("relays"), ""))
        )
        .withColumn("first_hop", F.array_position("relays", relay))
        .withColumn(
            "last_hop",
            F.size("relays") + 1 - F.array_position(F.reverse("relays"), relay),
        )
    )
    return hops.groupBy("relay").agg(
        F.count("*").alias("requests"),
        F.count_distinct(client_or_null(F.col("client"))).alias("clients"),
        F.count_if(is_server_error()).alias("server_errors"),
        F.count_if(F.col("last_hop") > F.col("first_hop")).alias("looped_requests"),
        F.min("first_hop").cast("int").alias("min_hop"),
        F.max("last_hop").cast("int").alias("max_hop"),
    )


def query_user_agent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and failure rate by user agent for the download and upload logs."""
    return user_agent_breakdown(
        read_downloads(spark, data_dir), read_uploads(spark, data_dir)
    )


def query_forwarding_relays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request, client and error counts per relay."""
    return forwarding_relays(read_downloads(spark, data_dir))
