"""Approximate nearest neighbour search by cosine similarity, using an IVF index and adaptive dimension scanning.

The inverted lists are concatenated and split into equal-sized shards, so a skewed list simply spans more shards.
Each block of queries is joined to the shards of the lists it probes, ``dimension_scan`` finds each query's top-k
within a shard, and a global top-k per query merges the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketlens.llm.arrays import lengths_to_offsets, mix64
from bucketlens.llm.dimension_scan import (
    RotatedSpace,
    Vectors,
    rescale_vectors,
    scan_top_k,
)
from bucketlens.sources.scratch import materialize
from bucketlens.sources.shipping import ship_library

_QUERIES_PER_BLOCK = 1_024
_SAMPLE_ROWS_PER_LIST = 16


@dataclass(frozen=True)
class VectorIndex:
    """Sharded IVF index. List ``i`` starts at position ``list_bounds[i]``; a shard spans ``shard_rows`` positions."""

    space: RotatedSpace
    list_bounds: np.ndarray
    shard_rows: int
    shards: DataFrame


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the searchable rows as ``id`` and ``vector``; other columns are ignored.

    Drops rows with a null id, vectors that are null, empty or zero or contain a null or non-finite component,
    and vectors whose dimension is not the most common one. Deduplicates by id, keeping the minimum vector.
    """
    rows = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    low = F.array_min("vector")
    high = F.array_max("vector")
    size = F.size("vector")
    is_finite = (
        (F.size(F.array_compact("vector")) == size)
        & (low > -math.inf)
        & (high < math.inf)
    )
    valid = rows.filter(
        F.col("id").isNotNull() & is_finite & ((low != 0) | (high != 0))
    )
    vectors = materialize(valid.groupBy("id").agg(F.min("vector").alias("vector")))
    return vectors.filter(
        size == F.lit(vectors.agg(F.mode(size, deterministic=True)).first()[0])
    )


def build_index(
    vectors: DataFrame,
    *,
    sample_rows: int = 32_768,
    shard_rows: int = 4_096,
    block_width: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Index the output of ``select_valid_vectors``, fitting centroids on at most ``sample_rows`` vectors.

    The number of inverted lists is the square root of the row count, capped by what the sample size supports.
    """
    ship_library(vectors.sparkSession)
    total_rows = vectors.count()
    sample = (
        _to_matrix(_sample(vectors, total_rows, sample_rows).toArrow())
        if total_rows
        else np.ones((1, 1))
    )
    list_count = max(
        1, min(math.isqrt(total_rows), sample_rows // _SAMPLE_ROWS_PER_LIST)
    )
    space = RotatedSpace.fit(sample, list_count, block_width, seed)

    @F.arrow_udf("long")
    def assign_list(vector: pa.Array) -> pa.Array:
        return pa.array(
            space.nearest_list(space.rotate(_to_matrix(pa.table({"vector": vector}))))
        )

    assigned = materialize(vectors.withColumn("list", assign_list("vector")))
    list_sizes = np.zeros(len(space.centroids), np.int64)
    for list_id, size in assigned.groupBy("list").count().collect():
        list_sizes[list_id] = size
    bounds = lengths_to_offsets(list_sizes)

    @F.arrow_udf("long")
    def assign_shard(ids: pa.Array, list_ids: pa.Array) -> pa.Array:
        offsets = (
            mix64(ids.to_numpy().view(np.uint64)).view(np.int64) % list_sizes[list_ids]
        )
        return pa.array((bounds[list_ids] + offsets) // shard_rows)

    def serialize_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("list", "ascending"), ("id", "ascending")])
        originals = _to_matrix(rows)
        columns = {
            "ids": rows["id"].to_numpy(),
            "lists": rows["list"].to_numpy(),
            "originals": originals,
        }
        packed = {name: [values.tobytes()] for name, values in columns.items()}
        return pa.table(
            {"shard": [key[0]], **packed, "blocks": [space.write_blocks(originals)]}
        )

    by_shard = assigned.withColumn("shard", assign_shard("id", "list")).groupBy("shard")
    shards = by_shard.applyInArrow(
        serialize_shard,
        "shard long, ids binary, lists binary, originals binary, blocks binary",
    )
    return VectorIndex(space, bounds, shard_rows, shards)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    *,
    probes: int | None = None,
    significance: float = 0.01,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query, excluding the vector with the same id.

    ``queries`` must come from ``select_valid_vectors``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``, the double-precision cosine similarity of the original vectors; ties go to the smaller id. A query
    scans its ``probes`` nearest lists (estimated by ``probes_for_recall`` by default), and more if those contain too
    few vectors. Each pruning test drops a true neighbour with probability below ``significance``. An empty index
    or query set returns no rows, as do queries whose dimension differs from the index's.
    """
    if k < 1:
        raise ValueError("k must be positive")
    neighbours = _search(
        index, queries, k, probes or probes_for_recall(index, queries, k), significance
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    *,
    sample_rows: int = 256,
) -> int:
    """Estimate how many lists to probe to reach ``recall``, using at most ``sample_rows`` queries.

    The ground truth comes from an exhaustive search in which pruning cannot drop a true neighbour.
    """
    list_count = len(index.space.centroids)
    sample = _sample(queries, queries.count(), sample_rows)
    ground_truth = _search(index, sample, k, list_count, significance=0.0)
    return math.ceil(
        ground_truth.agg(F.percentile("list_rank", recall)).first()[0] or list_count
    )


def _search(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, significance: float
) -> DataFrame:
    """Return ranked neighbours, each with a ``list_rank`` that ranks its list by distance to the query."""
    space = index.space
    bounds = index.list_bounds
    shard_rows = index.shard_rows
    critical_shares = space.critical_shares(significance)

    def route_queries(block: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield one row per probed shard, with the queries that probe its lists and the ranks of those lists."""
        originals = _to_matrix(block)
        ids = block["id"].to_numpy()
        list_order = space.lists_by_nearness(space.rotate(originals))
        probe_counts = np.maximum(
            (np.cumsum(np.diff(bounds)[list_order], axis=1) <= k).sum(axis=1) + 1,
            probes,
        )
        ranks = np.argsort(list_order, axis=1).astype(np.int32) + 1
        ranks[ranks > probe_counts[:, None]] = 0
        for shard_id, start in enumerate(range(0, bounds[-1], shard_rows)):
            first_list, last_list = (
                np.searchsorted(bounds, [start, start + shard_rows - 1], "right") - 1
            )
            if (query_mask := ranks[:, first_list : last_list + 1].any(axis=1)).any():
                columns = {
                    "asking": ids,
                    "queries": originals,
                    "ranks": ranks[:, first_list : last_list + 1],
                }
                packed = {
                    name: [values[query_mask].tobytes()]
                    for name, values in columns.items()
                }
                yield pa.record_batch(
                    {"shard": [shard_id], "first_list": [first_list], **packed}
                )

    def route_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from route_queries(pa.Table.from_batches(batches))

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_struct_array():
                yield _scan_shard(space, k, critical_shares, request.as_py())

    queries = queries.filter(F.size("vector") == space.dimensions)
    block_id = F.pmod(
        F.xxhash64("id"), F.lit(queries.count() // _QUERIES_PER_BLOCK + 1)
    )
    requests = (
        queries.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(
            route_block,
            "shard long, first_list long, asking binary, queries binary, ranks binary",
        )
    )
    requests_with_shards = requests.join(index.shards.hint("merge"), "shard")
    candidates = requests_with_shards.mapInArrow(
        scan_shards, "query_id long, vec_id long, score double, list_rank int"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _scan_shard(
    space: RotatedSpace, k: int, critical_shares: list[float], request: dict
) -> pa.RecordBatch:
    originals, query_matrix = (
        np.frombuffer(request[name]).reshape(-1, space.dimensions)
        for name in ("originals", "queries")
    )
    indexed = Vectors(
        np.frombuffer(request["ids"], np.int64),
        originals,
        space.read_blocks(request["blocks"]),
    )
    queries = Vectors(
        np.frombuffer(request["asking"], np.int64),
        query_matrix,
        space.read_blocks(space.write_blocks(query_matrix)),
    )
    local_list_ids = np.frombuffer(request["lists"], np.int64) - request["first_list"]
    ranks = np.frombuffer(request["ranks"], np.int32).reshape(len(query_matrix), -1)
    query_idx, row_idx, scores = scan_top_k(
        indexed, local_list_ids, queries, ranks > 0, k, critical_shares
    )
    candidates = {
        "query_id": queries.ids[query_idx],
        "vec_id": indexed.ids[row_idx],
        "score": scores,
    }
    return pa.record_batch(
        {**candidates, "list_rank": ranks[query_idx, local_list_ids[row_idx]]}
    )


def _sample(vectors: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` of the ``total_rows`` vectors."""
    sample_key = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(max(total_rows, 1)))
    return (
        vectors.filter(sample_key < max_rows + 64)
        .orderBy(sample_key, "id")
        .limit(max_rows)
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = pc.list_flatten(rows["vector"]).to_numpy().astype(np.float64)
    return rescale_vectors(values.reshape(rows.num_rows, -1))
