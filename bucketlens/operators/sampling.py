"""Uniform samples of a fixed size per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    seed: int,
    row_id: Column | None = None,
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement (all rows of smaller groups) and add ``weight``.

    A group's weights sum to its row count. Rows are ranked by a hash of the seed, their content and ``row_id``,
    which distinguishes duplicates. Each task shuffles only its lowest hashes per group, and group sizes come
    from a second pass over the key columns. ``row_id`` defaults to the row's position in its partition; a stored
    ID column also makes the sample independent of the partitioning.
    """
    if sample_size < 1:
        raise ValueError("the sample size must be at least 1")
    # Wrap the keys in a struct to make the join with the weights null-safe.
    group_key = F.struct(*keys).alias("_group")
    group_size = F.count("*")
    weights = df.groupBy(group_key).agg(
        (group_size / F.least(group_size, F.lit(sample_size))).alias("weight")
    )
    row_hash = F.xxhash64(
        F.lit(seed),
        F.monotonically_increasing_id() if row_id is None else row_id,
        *df.columns,
    )
    return (
        df.withColumn("_ticket", row_hash)
        .withColumn(
            "_place", F.row_number().over(Window.partitionBy(*keys).orderBy("_ticket"))
        )
        .filter(F.col("_place") <= sample_size)
        .select(*df.columns, group_key)
        .join(weights, "_group")
        .select(*df.columns, "weight")
    )
