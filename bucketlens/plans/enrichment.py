"""Enrichment of requests with the service's domain list and analyst-supplied CIDR blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketlens.functions.addresses import ipv4_number
from bucketlens.operators.lookup import lookup_join
from bucketlens.plans.requests import (
    union_logs,
    domain,
    all_non_empty,
    is_served,
    select_timed_downloads,
)

UNKNOWN_NETWORK = "unknown"

_CELL_BITS = 16


def with_bucket(
    df: DataFrame, domains: DataFrame, *, stored: bool = False
) -> DataFrame:
    """Replace ``domain`` with the ``bucket`` that it maps to. Rows with unlisted domains are dropped.

    See ``lookup_join`` for ``stored``.
    """
    return lookup_join(
        df, domains.select("domain", "bucket"), ["domain"], stored=stored
    ).drop("domain")


def get_object_reads(
    downloads: DataFrame, domains: DataFrame, *columns: str
) -> DataFrame:
    """Return ``bucket``, ``key``, ``columns`` and ``time`` for served downloads of known objects."""
    reads = select_timed_downloads(
        downloads.filter(is_served()), domain(), "key", *columns
    )
    return with_bucket(reads.filter(all_non_empty("key")), domains)


def build_object_timeline(reads: DataFrame, writes: DataFrame) -> DataFrame:
    """Return a ``reads`` count and a ``written`` flag for each object and second in which it was accessed."""
    group_keys = ["bucket", "key", "time"]
    is_write = F.col("log_name") == "upload"
    return (
        union_logs(reads, writes, *group_keys)
        .groupBy(group_keys)
        .agg(F.count_if(~is_write).alias("reads"), F.bool_or(is_write).alias("written"))
    )


def with_network(df: DataFrame, networks: DataFrame) -> DataFrame:
    """Add the ``carrier`` and ``area`` of the CIDR block that is the longest prefix match for ``client``.

    A range join would compare every row with every block. Instead the blocks are grouped under each /16
    that they overlap, so an equi-join gives each row a short list of candidates.
    """
    address = F.col("_address")
    with_address = df.withColumn("_address", ipv4_number(F.col("client")))
    with_cell = with_address.withColumn(
        "_cell", F.coalesce(F.shiftright(address, _CELL_BITS), F.lit(-1))
    )
    matching_blocks = F.filter(
        "_blocks", lambda block: address.between(block["first"], block["last"])
    )
    network_cols = [
        F.coalesce(f"_block.{name}", F.lit(UNKNOWN_NETWORK)).alias(name)
        for name in ("carrier", "area")
    ]
    return (
        lookup_join(with_cell, _group_blocks_by_cell(networks), ["_cell"], "left")
        .withColumn("_block", F.array_max(matching_blocks))
        .select(*df.columns, *network_cols)
    )


def _group_blocks_by_cell(networks: DataFrame) -> DataFrame:
    """Collect CIDR blocks per /16 as structs that sort by prefix length. The distinct count per /16 is bounded."""
    prefix_length = F.substring_index("cidr", "/", -1).cast("int")
    first_address = ipv4_number(F.substring_index("cidr", "/", 1))
    blocks = networks.select(
        prefix_length.alias("length"), first_address.alias("first"), "carrier", "area"
    ).withColumn(
        "last", F.col("first") + F.pow(F.lit(2), 32 - F.col("length")).cast("long") - 1
    )
    cells = F.sequence(
        F.shiftright("first", _CELL_BITS), F.shiftright("last", _CELL_BITS)
    )
    return (
        blocks.withColumn("_cell", F.explode(cells))
        .groupBy("_cell")
        .agg(F.collect_list(F.struct(*blocks.columns)).alias("_blocks"))
    )
