"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours. This
removes a constant fraction of the nodes regardless of topology, so even a long chain needs only a logarithmic
number of iterations, each on a smaller graph. A high-degree node costs a partial aggregation and a lookup join;
its neighbours are never collected in a single task.

Before each iteration, every task contracts the edges in its partition into star graphs, which then merge in one
step. Once the remaining edges fit in a single task, its stars are final, which avoids a long tail of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketlens.operators.lookup import fits_broadcast, prepare_join
from bucketlens.sources.scratch import materialize

_EDGE_COLUMNS = ("node", "peer")

#: Number of edges a task contracts in memory at a time. Does not affect results.
EDGES_IN_MEMORY = 1_000_000


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes`` holding the representative node of each connected component.

    ``nodes`` must have a ``node`` column and may have others. ``edges`` holds undirected (``node``, ``peer``) pairs.
    """
    labelled_nodes = nodes.withColumn("component", F.col("node"))
    for iteration in count():
        edges = materialize(_deduplicate_edges(edges))
        if edges.count() <= EDGES_IN_MEMORY:
            stars = materialize(
                _contract_within_partitions(edges.coalesce(1), seed=iteration).toDF(
                    "_from", "_into"
                )
            )
            return _apply_merges(
                labelled_nodes, "component", stars, fits_broadcast(stars)
            )
        edges = materialize(_contract_within_partitions(edges, seed=iteration))
        merges = materialize(_find_node_merges(edges, seed=iteration))
        broadcast = fits_broadcast(merges)
        labelled_nodes = _apply_merges(labelled_nodes, "component", merges, broadcast)
        for col in _EDGE_COLUMNS:
            edges = _apply_merges(edges, col, merges, broadcast)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop duplicate edges and self-loops. Partitioning by both endpoints avoids skew from high-degree nodes."""
    return (
        edges.filter(F.col("node") != F.col("peer"))
        .select(
            F.least(*_EDGE_COLUMNS).alias("node"),
            F.greatest(*_EDGE_COLUMNS).alias("peer"),
        )
        .distinct()
    )


def _contract_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Link every node to the lowest-hash node reachable within its partition."""

    def build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        node, peer, node_hash, peer_hash = pa.Table.from_batches(batches).columns
        encoded_nodes = pa.concat_arrays(node.chunks + peer.chunks).dictionary_encode()
        endpoints = encoded_nodes.indices.to_numpy()
        hashes = np.empty(len(encoded_nodes.dictionary), np.int64)
        hashes[endpoints] = np.concatenate([node_hash, peer_hash])
        hash_order = np.argsort(hashes)
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

        # Union-find over nodes indexed by hash rank: attach each root to a lower one, then compress paths.
        parent = np.arange(len(hash_order))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        leaves = np.flatnonzero(parent != np.arange(len(parent)))
        columns = [
            encoded_nodes.dictionary.take(hash_order[ranks])
            for ranks in (leaves, parent[leaves])
        ]
        return pa.record_batch(columns, names=list(_EDGE_COLUMNS))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= EDGES_IN_MEMORY:
                yield build_star_edges(buffer)
                buffer = []
        if buffer:
            yield build_star_edges(buffer)

    hashed = edges.select(
        *_EDGE_COLUMNS,
        *[F.xxhash64(F.lit(seed), col).alias(f"{col}_hash") for col in _EDGE_COLUMNS],
    )
    return hashed.mapInArrow(contract_partition, edges.schema)


def _find_node_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node (``_from``) to its lowest-hash neighbour (``_into``), unless its own hash is the lowest."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("hash"), F.col(col).alias("name"))
        for col in _EDGE_COLUMNS
    ]
    return (
        edges.select(
            F.explode(F.array(*_EDGE_COLUMNS)).alias("_from"),
            F.least(*endpoints).alias("lowest"),
        )
        .groupBy("_from")
        .agg(F.min("lowest")["name"].alias("_into"))
        .filter(F.col("_from") != F.col("_into"))
    )


def _apply_merges(
    df: DataFrame, column: str, merges: DataFrame, broadcast: bool
) -> DataFrame:
    join = prepare_join(df, [column], "left", broadcast=broadcast)
    joined_df = join(merges.withColumnRenamed("_from", column))
    return joined_df.withColumn(column, F.coalesce("_into", column)).select(df.columns)
