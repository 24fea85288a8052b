"""Verify that texts in a cluster are pairwise similar, using one comparison per text.

A million texts generated from one template land in the same hot MinHash buckets, producing too many pairs to
compare. Such a cluster (column ``crowd``) has a *centroid* (column ``centre``): the shingles found in a majority of
its sampled texts. Suppose the centroid has ``c`` shingles, and two texts together miss ``a`` of them and contain
``b`` others. They then share at least ``c - a`` shingles out of at most ``c + b``, which meets a Jaccard threshold
``t`` if ``a + t * b <= (1 - t) * c``. Texts that each use at most half of that distance budget are therefore
pairwise similar, and they form the cluster's *core*.

Clusters and centroids are estimated from a sample and may be inaccurate. That can only shrink a core, since each
member is compared with the centroid exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketlens.llm.minhash import Similarity
from bucketlens.llm.rows import split_by_keys
from bucketlens.llm.tasks import rebatch_by_size
from bucketlens.operators.lookup import lookup_join
from bucketlens.sources.scratch import materialize

_SAMPLES_PER_HOT_BUCKET = 32
_CENTROID_SAMPLE_SIZE = 24
_ROUNDING_MARGIN = 1e-6


def find_cores(
    nodes: DataFrame,
    with_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    hot_bucket_size: int,
) -> DataFrame:
    """Return each core ``node``, its ``core`` ID (the smallest node) and ``links`` (total copies of the other members).

    ``nodes`` has columns ``node``, ``key``, ``copies`` and ``buckets``; ``with_texts`` adds ``text`` to a subset of it.
    Only buckets with roughly ``hot_bucket_size`` nodes or more are searched for cores.
    """
    hot_buckets = _find_hot_buckets(nodes, hot_bucket_size)
    if hot_buckets is None:
        return nodes.select(
            "node", F.col("node").alias("core"), F.col("copies").alias("links")
        ).limit(0)
    candidates, _ = split_by_keys(
        nodes.withColumn("bucket", F.explode("buckets")).drop("buckets"),
        hot_buckets,
        "bucket",
    )
    by_node = lookup_join(candidates, hot_buckets, ["bucket"]).groupBy(
        "node", "key", "copies"
    )
    members = materialize(
        with_texts(materialize(by_node.agg(F.max_by("crowd", "size").alias("crowd"))))
    )

    with_counts = lookup_join(members, members.groupBy("crowd").count(), ["crowd"])
    samples = (
        with_counts.filter(
            F.pmod(F.xxhash64("key"), F.col("count")) < _CENTROID_SAMPLE_SIZE
        )
        .select("crowd", "text")
        .groupBy("crowd")
    )
    centroids = materialize(
        samples.applyInArrow(
            lambda sample: _compute_centroid(similarity, sample),
            "crowd long, centre binary",
        )
    )
    with_centroids = lookup_join(members.drop("key"), centroids, ["crowd"])
    core_members = materialize(
        with_centroids.mapInArrow(
            partial(_filter_near_centroid, similarity),
            "crowd long, node long, copies long",
        )
    )

    cores = core_members.groupBy("crowd").agg(
        F.min("node").alias("core"), F.sum("copies").alias("total")
    )
    links = (F.col("total") - F.col("copies")).alias("links")
    return materialize(
        lookup_join(core_members, cores, ["crowd"])
        .select("node", "core", links)
        .filter(F.col("links") > 0)
    )


def is_close(threshold: float, shingles: np.ndarray, centre: np.ndarray) -> bool:
    """Return whether the distance from ``shingles`` to ``centre`` is at most half of what ``threshold`` allows."""
    overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
    distance = len(centre) - overlap + threshold * (len(shingles) - overlap)
    return 2 * distance + _ROUNDING_MARGIN <= (1 - threshold) * len(centre)


def _find_hot_buckets(nodes: DataFrame, hot_bucket_size: int) -> DataFrame | None:
    """Return each hot ``bucket`` with its sampled ``size`` and cluster ID (``crowd``), or None if there are none.

    One template creates a hot bucket in every band. To group them, each bucket is assigned to the bucket that is
    most often the largest for its nodes.
    """
    sample_modulus = max(hot_bucket_size // _SAMPLES_PER_HOT_BUCKET, 1)
    sample = nodes.filter(F.pmod(F.xxhash64("key"), F.lit(sample_modulus)) == 0)
    buckets = sample.select("node", F.explode("buckets").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    hot_buckets = materialize(
        sizes.filter(F.col("size") * sample_modulus > hot_bucket_size)
    )
    if hot_buckets.isEmpty():
        return None
    largest_bucket = F.max(F.struct("size", "bucket")).over(Window.partitionBy("node"))[
        "bucket"
    ]
    votes = lookup_join(buckets, hot_buckets, ["bucket"]).withColumn(
        "fullest", largest_bucket
    )
    return materialize(
        votes.groupBy("bucket", "size").agg(
            F.mode("fullest", deterministic=True).alias("crowd")
        )
    )


def _compute_centroid(similarity: Similarity, sample: pa.Table) -> pa.Table:
    shingles, doc_freqs = np.unique(
        np.concatenate(similarity.shingles(sample["text"])), return_counts=True
    )
    return pa.table(
        {
            "crowd": sample["crowd"][:1],
            "centre": [shingles[2 * doc_freqs > sample.num_rows].tobytes()],
        }
    )


def _filter_near_centroid(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        centroids = (
            np.frombuffer(centroid.as_buffer(), np.uint64)
            for centroid in batch["centre"]
        )
        mask = list(
            map(
                partial(is_close, similarity.threshold),
                similarity.shingles(batch["text"]),
                centroids,
            )
        )
        yield batch.select(["crowd", "node", "copies"]).filter(pa.array(mask))
