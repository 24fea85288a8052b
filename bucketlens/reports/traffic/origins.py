"""Download traffic sources: referring sites and CDN origin fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.headers import header_field
from bucketlens.functions.numbers import byte_sum, widen_to_decimal
from bucketlens.functions.times import HOUR
from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.operators.sessions import merge_sessions
from bucketlens.plans.parsing import parse_downloads, read_downloads
from bucketlens.plans.requests import (
    all_non_empty,
    is_served,
    is_full_download,
    select_timed_downloads,
)
from bucketlens.schemas import DOWNLOAD
from bucketlens.sources.extract import read_table
from bucketlens.sources.scratch import materialize


def referer_traffic(download_log: DataFrame, domains: DataFrame) -> DataFrame:
    """Return each account's referring sites, excluding its own domains, with their share of its downloads."""
    referer = F.lower(
        F.replace(header_field(F.col("reqheader"), "Referer"), F.lit("\\"))
    )
    site = F.regexp_extract(referer, r"\Ahttps?://([^/:?#]*)", 1).alias("site")
    site_counts = materialize(
        select_with_pushdown_barrier(
            parse_downloads(download_log.filter(is_served()), keep=[site]),
            "uid",
            "site",
            "key",
        )
        .filter(all_non_empty("uid"))
        .groupBy("uid", "site")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct(F.nullif("key", F.lit(""))).alias("objects"),
        )
    )
    owned_sites = domains.select("uid", F.col("domain").alias("site"))
    external_sites = site_counts.filter(all_non_empty("site")).join(
        owned_sites, ["uid", "site"], "anti"
    )
    account_totals = site_counts.groupBy("uid").agg(
        F.sum("requests").alias("account_requests")
    )
    share = F.col("requests") / F.col("account_requests")
    return lookup_join(external_sites, account_totals, ["uid"]).select(
        *site_counts.columns, share.alias("share")
    )


def cdn_repeat_fetches(downloads: DataFrame, *, within: int = HOUR) -> DataFrame:
    """Count full-object fetches repeated ``within`` seconds, per CDN and host.

    The CDN cache should have served these repeats. Fetches are sessionized with ``within`` as the maximum gap.
    Every fetch after the first in a session is a repeat, so counting sessions is sufficient.
    """
    session_keys = ["x_from_cdn", "host", "key", "fsize"]
    fetches = (
        select_timed_downloads(
            downloads.filter(is_full_download() & all_non_empty("x_from_cdn")),
            *DOWNLOAD.names,
        )
        .filter(all_non_empty("host", "key") & (F.col("fsize") > 0))
        .distinct()
        .withColumns(
            {"start_time": F.col("time"), "end_time": F.col("time"), "count": F.lit(1)}
        )
    )
    fetch_count = F.col("count")
    size = widen_to_decimal(F.col("fsize"))
    return (
        merge_sessions(fetches, session_keys, within, sums=["count"])
        .groupBy("x_from_cdn", "host")
        .agg(
            F.sum(fetch_count).alias("fetches"),
            byte_sum(fetch_count * size).alias("fetched_bytes"),
            F.sum(fetch_count - 1).alias("repeat_fetches"),
            byte_sum((fetch_count - 1) * size).alias("repeat_bytes"),
        )
    )


def query_referer_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external sites that link to each account's objects."""
    download_log = read_table(spark, data_dir, "download_log")
    return referer_traffic(download_log, read_table(spark, data_dir, "bucket_domains"))


def query_cdn_repeat_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of CDN fetches repeated within an hour."""
    return cdn_repeat_fetches(read_downloads(spark, data_dir))
