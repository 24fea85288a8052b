"""Audience overlap: objects and domains that are accessed by the same clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.overlap import (
    find_overlapping_sets,
    generate_prefix_candidates,
    sort_members_by_frequency,
)
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.requests import (
    client,
    domain,
    all_non_empty,
    has_client,
    is_served,
)
from bucketlens.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9


def codownloaded_objects(downloads: DataFrame, *, min_shared: int = 3) -> DataFrame:
    """Find object pairs within an account that have at least ``min_shared`` clients in common, for prefetching.

    ``lift`` is the ratio of observed shared clients to the number expected under independence. The result is exact.
    """
    audiences = materialize(
        select_with_pushdown_barrier(
            downloads.filter(is_served()), "uid", "key", client()
        )
        .filter(all_non_empty("uid", "key") & has_client())
        .toDF("uid", "set", "member")
        .distinct()
    )
    pairs = find_overlapping_sets(audiences, ["uid"], lambda size: F.lit(min_shared))
    clients_per_account = audiences.groupBy("uid").agg(
        F.count_distinct("member").alias("clients")
    )
    return lookup_join(pairs, clients_per_account, ["uid"]).select(
        "uid",
        F.col("set_a").alias("key_a"),
        F.col("set_b").alias("key_b"),
        F.col("shared").alias("shared_clients"),
        F.col("size_a").alias("clients_a"),
        F.col("size_b").alias("clients_b"),
        (F.col("shared") / F.col("size_a") * F.col("clients") / F.col("size_b")).alias(
            "lift"
        ),
    )


def audience_overlap(
    downloads: DataFrame,
    *,
    min_similarity: float = 0.32,
    min_clients: int = 5,
    sketch_size: int = 512,
) -> DataFrame:
    """Find domain pairs whose client sets have a Jaccard similarity of at least ``min_similarity``.

    Each domain is represented by a bottom-k sketch of its ``sketch_size`` lowest client hashes. Similarity is
    exact for audiences up to that size. For larger ones the standard error is about 0.02, so the default
    threshold almost never misses a pair whose true similarity is 0.4.
    """
    sketches = build_audience_sketches(downloads, min_clients, sketch_size)
    pairs = find_candidate_domain_pairs(sketches, min_similarity, sketch_size)
    for side in ("smaller", "larger"):
        pairs = lookup_join(
            pairs, sketches.toDF(side, f"{side}_members", f"{side}_size"), [side]
        )

    # The larger audience's sketch is a uniform sample, and the smaller audience's sketch covers roughly the same
    # hash range or more, so the overlap fraction in the sample extrapolates to the full audience.
    smaller_size = F.col("smaller_size")
    larger_size = F.col("larger_size")
    sketch_overlap = F.size(F.array_intersect("smaller_members", "larger_members"))
    estimated_overlap = F.least(
        F.round(
            sketch_overlap / F.least(larger_size, F.lit(sketch_size)) * larger_size
        ),
        smaller_size,
    )
    return pairs.select(
        F.least("smaller", "larger").alias("domain_a"),
        F.greatest("smaller", "larger").alias("domain_b"),
        (estimated_overlap / (smaller_size + larger_size - estimated_overlap)).alias(
            "similarity"
        ),
    ).filter(F.col("similarity") >= min_similarity)


def build_audience_sketches(
    downloads: DataFrame, min_clients: int, sketch_size: int
) -> DataFrame:
    """Build a sketch per domain (``set``) with the ``members`` shared with other sketches and the audience ``size``."""
    domain_clients = materialize(
        select_with_pushdown_barrier(downloads, domain(), client())
        .filter(all_non_empty("domain") & has_client())
        .select(F.col("domain").alias("set"), F.xxhash64("client").alias("member"))
        .distinct()
    )
    audience_sizes = (
        domain_clients.groupBy("set")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_clients)
    )
    bottom_k = materialize(
        domain_clients.withColumn(
            "place", F.row_number().over(Window.partitionBy("set").orderBy("member"))
        )
        .filter(F.col("place") <= sketch_size)
        .join(audience_sizes, "set")
    )
    return materialize(
        sort_members_by_frequency(bottom_k).join(
            bottom_k.filter(F.col("place") == 1).select("set", "size"), "set"
        )
    )


def find_candidate_domain_pairs(
    sketches: DataFrame, min_similarity: float, sketch_size: int
) -> DataFrame:
    """Generate candidate pairs from the output of ``build_audience_sketches`` using prefix filtering.

    At similarity ``t``, an audience shares at least ``2t / (1 + t)`` of its clients with an equal or larger audience.
    The required sketch overlap can be lower only when the larger audience is sampled: ``t * sketch_size`` members.
    """
    member_count = F.least("size", F.lit(sketch_size))
    min_overlap_as_smaller = F.least(
        member_count * 2 * min_similarity / (1 + min_similarity),
        F.lit(sketch_size * min_similarity),
    )
    min_overlap_as_larger = member_count * min_similarity
    return generate_prefix_candidates(
        sketches,
        F.ceil(min_overlap_as_smaller - _ROUNDING_TOLERANCE),
        F.ceil(min_overlap_as_larger - _ROUNDING_TOLERANCE),
    )


def query_codownloaded_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return object pairs within an account that have at least three clients in common."""
    return codownloaded_objects(read_downloads(spark, data_dir))


def query_approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domain pairs with similar client sets."""
    return audience_overlap(read_downloads(spark, data_dir))
