"""Running sums, maxima and ranks over groups that may be too large for one task.

A plain window sorts a whole group in a single task. Here a hot group is split into consecutive blocks that
are scanned in parallel. Only one summary row per block passes through a window over the whole group, to
compute the carry-over from preceding blocks. Other groups are not split and cost a single shuffle.

``block`` is an integer that is non-decreasing in ``order_by``, such as the hour of a timestamp. Keys and blocks
must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketlens.operators.hot_keys import HotKeys
from bucketlens.sources.scratch import materialize

Order = Sequence[Column | str]

_WHOLE_GROUP = -(2**63)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Order,
    **amounts: Column,
) -> DataFrame:
    """Add the cumulative sum of each of ``amounts`` within the group, including the current row."""
    return _compute_running_totals(
        _with_block(df, keys, block), keys, order_by, amounts
    )


def preceding_maxima(
    df: DataFrame, keys: Sequence[str], block: Column, order_by: Order, **values: Column
) -> DataFrame:
    """Add the maximum of each of ``values`` over the group's preceding rows, or null if there are none."""
    scanned = _prefix_scan(
        _with_block(df, keys, block), keys, order_by, F.max, values, through=-1
    )
    return scanned.select(
        *df.columns,
        *[F.greatest(f"_carried_{name}", name).alias(name) for name in values],
    )


def rank_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, **amounts: Column
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and running totals of ``amounts``.

    For orderings without natural blocks: range partitioning finds evenly sized blocks by sampling. They are
    materialized before use, since resampling would change the partition boundaries.
    """
    ranges = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    return _compute_running_totals(
        ranges, keys, order_by, {"position": F.lit(1), **amounts}
    )


def _with_block(df: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    df = materialize(df)
    if keys:
        block = F.when(HotKeys.of(df, keys).is_hot(), block).otherwise(_WHOLE_GROUP)
    return df.withColumn("_block", block)


def _compute_running_totals(
    blocks: DataFrame, keys: Sequence[str], order_by: Order, amounts: dict[str, Column]
) -> DataFrame:
    scanned = _prefix_scan(
        blocks, keys, order_by, F.sum, amounts, through=Window.currentRow
    )
    totals = [
        (F.zeroifnull(f"_carried_{name}") + F.zeroifnull(name)).alias(name)
        for name in amounts
    ]
    return scanned.select(*blocks.columns, *totals).drop("_block")


def _prefix_scan(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregate: Callable[[Column | str], Column],
    measures: dict[str, Column],
    through: int,
) -> DataFrame:
    """Add each measure's running aggregate within its block, and its carry-over from earlier blocks as ``_carried_NAME``."""
    block_keys = [*keys, "_block"]
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        blocks.filter(F.col("_block") != _WHOLE_GROUP)
        .groupBy(block_keys)
        .agg(*[aggregate(measure).alias(name) for name, measure in measures.items()])
        .select(
            *block_keys,
            *[
                aggregate(name).over(carry_window).alias(f"_carried_{name}")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy(block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, through)
    )
    # A shuffle hash join produces the partitioning that the window requires, so both share one shuffle.
    return blocks.join(carry_over.hint("shuffle_hash"), block_keys, "left").withColumns(
        {
            name: aggregate(measure).over(running_window)
            for name, measure in measures.items()
        }
    )
