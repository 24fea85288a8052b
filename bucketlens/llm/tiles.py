"""Partition pairwise comparisons within arbitrarily large groups into tasks of bounded size.

Each group is split into blocks, and each pair of blocks forms a *tile*. Member pairs are generated only inside the
task that processes their tile. Members of the same ``core`` need no comparison, so when it reduces cost, a group's
largest core gets dedicated blocks with negative ids. No tiles are generated between those blocks.

Each member has a ``node``, a ``group``, a ``weight`` of at least 1 and a ``core``, which is usually null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketlens.llm.arrays import concat_ranges, run_bounds, slices_by_weight
from bucketlens.llm.rows import split_by_keys
from bucketlens.operators.lookup import lookup_join
from bucketlens.sources.scratch import materialize

#: Key columns that identify a tile.
TILE_KEYS = ["group", "low_block", "high_block"]

_PAIR_BATCH_SIZE = 1 << 15


def plan_blocks(
    members_df: DataFrame, block_weight: int, *extra_columns: str
) -> DataFrame:
    """Return one block plan per ``group`` with pairs to compare. ``extra_columns`` must be constant within a group.

    ``core_blocks`` is the block count for ``main_core``, and ``blocks`` is the count for the remaining members.
    ``cost`` is the total weight of the group's tiles.
    """
    aggs = [F.sum("weight").alias("weight"), F.count("*").alias("count")]
    cores_df = (
        members_df.filter(F.col("core").isNotNull()).groupBy("group", "core").agg(*aggs)
    )
    largest_core_df = cores_df.groupBy("group").agg(
        F.max(F.struct("weight", "count", "core")).alias("main")
    )
    groups_df = (
        members_df.groupBy("group", *extra_columns)
        .agg(*aggs)
        .filter(F.col("count") > 1)
        .join(largest_core_df, "group", "left")
    )
    null_core = F.lit(None).cast(groups_df.schema["main"].dataType)
    best_layout = F.least(
        _block_layout(F.col("main"), block_weight),
        _block_layout(null_core, block_weight),
    )
    plans_df = groups_df.withColumn("layout", best_layout).select(
        "group", *extra_columns, "layout.*"
    )
    return materialize(plans_df.filter(F.col("blocks") > 0))


def with_plan(members_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Join members to their group's block plan, dropping groups that are not in ``plans_df``."""
    candidates_df, _ = split_by_keys(members_df, plans_df, "group")
    return lookup_join(
        candidates_df,
        plans_df.select("group", "blocks", "core_blocks", "main_core"),
        ["group"],
    )


def deal_tiles(planned_df: DataFrame, *columns: str) -> DataFrame:
    """Replicate each ``with_plan`` row to every tile that contains its block, then partition and sort by tile."""
    in_core = F.col("core") == F.col("main_core")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, -1 - F.pmod(node_hash, F.col("core_blocks"))).otherwise(
        F.pmod(node_hash, F.col("blocks"))
    )
    other_blocks = F.sequence(
        F.when(in_core, 0).otherwise(-F.col("core_blocks")), F.col("blocks") - 1
    )
    paired_df = planned_df.select(
        "*", block.alias("block"), F.explode(other_blocks).alias("other")
    )
    tiled_df = paired_df.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )
    sort_keys = [*TILE_KEYS, "block", "node"]
    return (
        tiled_df.select(*sort_keys, "core", *columns)
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*sort_keys)
    )


def tile_bounds(tiles: pa.RecordBatch) -> np.ndarray:
    return run_bounds(*[tiles[name].to_numpy() for name in TILE_KEYS])


def tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of each tile's pairs, within one block or across two, excluding pairs in the same core."""
    tile_sizes = np.diff(tile_bounds(tiles))
    tile_end = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    block, low, high = (
        tiles[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    block_bounds = run_bounds(tile_end, block)
    row_indices = np.arange(tiles.num_rows)
    right_starts = np.where(
        low == high, row_indices + 1, np.repeat(block_bounds[1:], np.diff(block_bounds))
    )
    pair_counts = tile_end - right_starts
    core = pc.coalesce(tiles["core"], tiles["node"]).to_numpy()
    for chunk in slices_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        cores_differ = core[left] != core[right]
        yield left[cores_differ], right[cores_differ]


def _block_layout(core: Column, block_weight: int) -> Column:
    """Compute a group's cost and block counts when ``core``, a nullable struct of core totals, gets its own blocks."""

    def count_blocks(weight: Column, count: Column) -> Column:
        return F.least(F.ceil(weight / block_weight), count)

    core_weight = F.zeroifnull(core["weight"])
    core_count = F.zeroifnull(core["count"])
    non_core_weight = F.col("weight") - core_weight
    blocks = count_blocks(non_core_weight, F.col("count") - core_count)
    core_blocks = count_blocks(core_weight, core_count)
    return F.struct(
        (F.col("weight") * blocks + non_core_weight * core_blocks).alias("cost"),
        blocks.alias("blocks"),
        core_blocks.alias("core_blocks"),
        core["core"].alias("main_core"),
    )
