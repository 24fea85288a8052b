"""A self-join of texts on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Texts with the same shingles collapse into one *node*, so exact duplicates only cost a partial aggregation.
2. In a cluster of near-duplicates, the nodes close to the centre form a *core*, whose pairs are known to be similar.
3. Other nodes that share a MinHash bucket are candidates. Their signatures are compared incrementally, and a pair
   is pruned once it is too unlikely to be similar. The remaining pairs form connected components (*neighbourhoods*).
4. Only texts in a neighbourhood are shuffled, and their unpruned pairs are verified exactly. A long chain of
   similar texts forms a large neighbourhood with few candidates, which is verified bucket by bucket instead.

Pairs exist only inside tasks, which receive bounded-size ``tiles`` and return link counts and a spanning forest.
Exact duplicates, cores and chains take linear work. The cost remains quadratic for texts too far from their
cluster's centre to be in its core: each of them is compared with the whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketlens.llm.arrays import union_components, lengths_to_offsets, slices_by_weight
from bucketlens.llm.cores import find_cores
from bucketlens.llm.minhash import SIGNATURE_VALUES, Similarity, jaccard
from bucketlens.llm.rows import nulls_last, split_by_keys, unwrap_columns, wrap_columns
from bucketlens.llm.tasks import (
    WORKING_BYTES,
    rebatch_by_size,
    small_batches,
    utf8,
    rebatch_by_group,
)
from bucketlens.llm.tiles import (
    TILE_KEYS,
    deal_tiles,
    plan_blocks,
    tile_bounds,
    tile_pairs,
    with_plan,
)
from bucketlens.operators.components import label_components
from bucketlens.operators.lookup import lookup_join
from bucketlens.sources.scratch import materialize
from bucketlens.sources.shipping import ship_library

#: Number of texts per block; blocks of long texts hold fewer. Does not affect results.
TEXTS_PER_BLOCK = 512

_SIGNATURES_PER_TEXT = 4
_SHINGLES_PER_TEXT = 1_000

# Up to this many blocks, shuffling a text once per block is about as cheap as once per shared bucket.
_SMALL_GROUP_BLOCKS = 8


def similarity_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return the id, ``class_id``, ``class_size`` and ``n_links`` of each input row.

    ``n_links`` counts the other rows that are similar to this one. A class is a connected component of the
    similarity graph, identified by its smallest id. Other columns are ignored, regardless of their names.

    A text shorter than one shingle is similar only to texts with the same words, so null, empty and blank texts
    form one class. Long texts are not truncated. The similarity threshold is inclusive. Ids may be null or
    duplicated: every row is counted, and null ids sort last. Empty input returns no rows.
    """
    with small_batches(docs.sparkSession):
        sketches, classes = _classify(
            docs, similarity, id_column, text_column, block_texts
        )
    labelled = lookup_join(
        sketches.select("key.id", "digest"), classes, ["digest"], "left"
    )
    is_singleton = F.col("class_size").isNull()
    return labelled.select(
        F.col("id").alias(id_column),
        F.when(is_singleton, F.col("id"))
        .otherwise(F.col("keeper.id"))
        .alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id, unchanged, from each class found by ``similarity_classes``."""
    with small_batches(docs.sparkSession):
        sketches, classes = _classify(
            docs, similarity, id_column, text_column, TEXTS_PER_BLOCK
        )
    members = lookup_join(sketches.select("key", "digest"), classes, ["digest"])
    keep_flags = materialize(
        members.select(
            "key", (F.col("key") == F.col("keeper")).alias("stays")
        ).distinct()
    )
    candidates, unmatched = split_by_keys(
        wrap_columns(docs, key=_row_key(id_column, text_column)), keep_flags, "key"
    )
    deduplicated = candidates.dropDuplicates(["key"]).join(
        keep_flags.filter(~F.col("stays")), "key", "anti"
    )
    return unwrap_columns(unmatched.unionByName(deduplicated))


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a join key whose text hash distinguishes rows that share an id. The struct makes equality null-safe."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(utf8(text_column)).alias("text_hash")
    )


def _min_key(key: str) -> Column:
    return F.min_by(key, F.struct(nulls_last(f"{key}.id"), f"{key}.text_hash")).alias(
        key
    )


def _classify(
    docs: DataFrame,
    similarity: Similarity,
    id_column: str,
    text_column: str,
    block_texts: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and shingle ``digest``, and per-digest statistics for classes with multiple rows."""
    ship_library(docs.sparkSession)
    texts = docs.select(
        _row_key(id_column, text_column).alias("key"), utf8(text_column).alias("text")
    )
    sketch_schema = (
        "digest binary, shingles long, buckets array<long>, signature binary"
    )
    key_type = texts.schema["key"].dataType.simpleString()
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, similarity), f"key {key_type}, {sketch_schema}"
        )
    )
    sketch_aggs = [
        F.first(name).alias(name) for name in ("shingles", "buckets", "signature")
    ]
    distinct_sketches = sketches.groupBy("digest").agg(
        F.count("*").alias("copies"), _min_key("key"), *sketch_aggs
    )
    nodes = materialize(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    def join_texts(df: DataFrame) -> DataFrame:
        candidate_texts, _ = split_by_keys(texts, df, "key")
        return df.join(candidate_texts.dropDuplicates(["key"]), "key")

    cores = find_cores(
        nodes.select("node", "key", "copies", "buckets"),
        join_texts,
        similarity,
        block_texts,
    )
    nodes_with_core = lookup_join(nodes, cores.drop("links"), ["node"], "left")
    weight = F.greatest(F.col("shingles") / _SHINGLES_PER_TEXT, F.lit(1))
    neighbourhoods = _find_candidate_components(
        nodes_with_core, cores, similarity, block_texts
    )
    members = materialize(
        nodes_with_core.drop("digest")
        .withColumn("weight", weight)
        .join(neighbourhoods, "node")
    )
    planned = materialize(_verification_groups(members, block_texts))
    tiles = deal_tiles(
        join_texts(planned), "copies", "signature", "buckets", "band", "text"
    )
    verified = materialize(
        tiles.mapInArrow(
            partial(_verify_candidates, similarity), "node long, peer long, links long"
        )
    )
    links = verified.unionByName(cores.withColumnRenamed("core", "peer"))

    components = label_components(
        links.groupBy("node").agg(F.sum("links").alias("links")),
        links.select("node", "peer"),
    )
    duplicate_nodes = materialize(
        nodes.select("node", "digest", "copies", "key")
        .join(components, "node", "left")
        .filter(F.col("links").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    classes = duplicate_nodes.groupBy("component").agg(
        _min_key("key").alias("keeper"), F.sum("copies").alias("class_size")
    )
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    digest_stats = lookup_join(duplicate_nodes, materialize(classes), ["component"])
    return sketches, materialize(
        digest_stats.select("digest", "keeper", "class_size", n_links)
    )


def _find_candidate_components(
    nodes: DataFrame, cores: DataFrame, similarity: Similarity, block_texts: int
) -> DataFrame:
    """Label each ``node`` that is in a candidate pair with its connected component, as ``neighbourhood``."""
    buckets = nodes.select(
        "node", "core", F.lit(1).alias("weight"), F.explode("buckets").alias("group")
    )
    candidates = with_plan(
        buckets, plan_blocks(buckets, block_texts * _SIGNATURES_PER_TEXT)
    )
    tiles = deal_tiles(
        candidates.join(nodes.select("node", "signature"), "node"), "signature"
    )
    candidate_edges = tiles.mapInArrow(
        partial(_generate_candidate_edges, similarity), "node long, peer long"
    )
    edges = materialize(candidate_edges.distinct()).union(cores.select("node", "core"))
    vertices = edges.select(F.explode(F.array("node", "peer")).alias("node")).distinct()
    return label_components(vertices, edges).withColumnRenamed(
        "component", "neighbourhood"
    )


def _verification_groups(members: DataFrame, block_texts: int) -> DataFrame:
    """Attach block plans to members, grouping by neighbourhood or, where cheaper, by bucket in each ``band``."""
    unsplit = members.withColumns({"group": F.col("neighbourhood"), "band": F.lit(0)})
    unsplit_plans = plan_blocks(unsplit, block_texts, "neighbourhood")
    large_groups = unsplit_plans.filter(F.col("blocks") > _SMALL_GROUP_BLOCKS).select(
        "neighbourhood", F.col("cost").alias("whole_cost")
    )
    if large_groups.isEmpty():
        return with_plan(unsplit, unsplit_plans)

    banded = (
        lookup_join(members, large_groups, ["neighbourhood"], "semi")
        .select("*", F.posexplode("buckets").alias("band", "group"))
        .withColumn("group", F.xxhash64("neighbourhood", "group"))
    )
    banded_plans = plan_blocks(banded, block_texts, "neighbourhood")
    costs = (
        banded_plans.groupBy("neighbourhood")
        .agg(F.sum("cost").alias("cost"))
        .join(large_groups, "neighbourhood")
    )
    groups_to_split = materialize(
        costs.filter(F.col("cost") < F.col("whole_cost")).select("neighbourhood")
    )
    plans = unsplit_plans.join(groups_to_split, "neighbourhood", "anti")
    plans = plans.unionByName(
        lookup_join(banded_plans, groups_to_split, ["neighbourhood"], "semi")
    )
    return with_plan(unsplit.unionByName(banded), materialize(plans))


def _compute_signatures(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        shingle_sets = similarity.shingles(batch["text"])
        buckets, signatures = similarity.sketch(shingle_sets)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "shingles": [len(shingles) for shingles in shingle_sets],
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * buckets.shape[1], buckets.ravel()
                ),
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def _generate_candidate_edges(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the pairs that survive pruning, skipping pairs that are already connected."""
    for tiles in rebatch_by_group(batches, TILE_KEYS):
        signatures = _decode_signatures(tiles)
        roots = np.arange(tiles.num_rows)
        for left, right in tile_pairs(tiles):
            is_disconnected = roots[left] != roots[right]
            roots = union_components(
                roots,
                *similarity.prune(
                    signatures, left[is_disconnected], right[is_disconnected]
                ),
            )
        leaves = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "node": tiles["node"].take(leaves),
                "peer": tiles["node"].take(roots[leaves]),
            }
        )


def _verify_candidates(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked node in a tile, yield its count of similar rows in that tile and a ``peer`` in its component."""
    for batch in rebatch_by_group(batches, TILE_KEYS):
        bounds = tile_bounds(batch)
        tile_bytes = np.diff(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[bounds]
        )
        for tile_slice in slices_by_weight(tile_bytes, WORKING_BYTES):
            tiles = batch[bounds[tile_slice.start] : bounds[tile_slice.stop]]
            left, right = _similar_pairs(similarity, tiles)
            copies = tiles["copies"].to_numpy()
            links = np.bincount(
                np.append(left, right), copies[np.append(right, left)], len(copies)
            ).astype(np.int64)
            peers = tiles["node"].take(
                union_components(np.arange(len(copies)), left, right)
            )
            yield pa.record_batch(
                {"node": tiles["node"], "peer": peers, "links": links}
            ).filter(links > 0)


def _similar_pairs(similarity: Similarity, tiles: pa.RecordBatch) -> np.ndarray:
    shingle_sets = similarity.shingles(tiles["text"])
    bounds = tile_bounds(tiles)
    candidates = np.hstack(list(_candidate_pairs(similarity, tiles)))
    pairs_by_tile = np.split(
        candidates, np.searchsorted(candidates[0], bounds[1:-1]), axis=1
    )
    scores = [
        jaccard(shingle_sets[start:end], *(pairs - start))
        for start, end, pairs in zip(bounds, bounds[1:], pairs_by_tile)
    ]
    return candidates[:, np.concatenate(scores) >= similarity.threshold]


def _candidate_pairs(
    similarity: Similarity, tiles: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the pairs that survive pruning. A pair that shares buckets in several bands is emitted only in the first."""
    signatures = _decode_signatures(tiles)
    band = tiles["band"].to_numpy()
    buckets = (
        tiles["buckets"]
        .flatten()
        .to_numpy()
        .reshape(tiles.num_rows, -1)[:, : band.max()]
    )
    is_earlier_band = np.arange(band.max()) < band[:, None]
    for pairs in tile_pairs(tiles):
        left, right = similarity.prune(signatures, *pairs)
        shares_earlier_bucket = (
            (buckets[left] == buckets[right]) & is_earlier_band[left]
        ).any(axis=1)
        yield np.stack([left, right])[:, ~shares_earlier_bucket]


def _decode_signatures(tiles: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(tiles["signature"].to_pylist()), np.uint8).reshape(
        -1, SIGNATURE_VALUES
    )
