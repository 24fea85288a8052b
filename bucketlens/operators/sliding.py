"""Sliding time windows for keys with too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketlens.functions.times import HOUR, floor_to


def with_forward_window_aggregates(
    df: DataFrame, keys: Sequence[str], seconds: int, **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` over the key's rows from each row's ``time`` to ``seconds`` later, inclusive.

    Each key is partitioned by hour. Rows near the start of an hour are replicated to the previous hour, whose
    last windows include them. Pre-aggregate ``df`` to one row per key and second to bound the partition size.
    """
    block_width = max(HOUR, seconds)
    primary_block = floor_to(F.col("time"), block_width)
    blocks = F.sequence(
        floor_to(F.col("time") - seconds, block_width),
        primary_block,
        F.lit(block_width),
    )
    forward_window = (
        Window.partitionBy(*keys, "_block").orderBy("time").rangeBetween(0, seconds)
    )
    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumns(
            {
                name: aggregate.over(forward_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(F.col("_block") == primary_block)
        .drop("_block")
    )
