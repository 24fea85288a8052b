"""Exact percentiles of groups too large for one task.

Spark's exact percentile holds all of a group's values in one task's memory. Here a logarithmic histogram
first locates the narrow bin containing the target rank, and only that bin's values are counted and sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketlens.functions.numbers import nearest_rank
from bucketlens.operators.lookup import lookup_join
from bucketlens.sources.scratch import materialize

#: Bins per factor of e. A bin spans 0.025% of its value, and all 64-bit integers fit in 360,000 bins.
BINS_PER_E = 4_096


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``count`` of non-null values and a percentile column for each entry of ``percents``.

    Uses the nearest-rank method, without interpolation: percentile P is the value at rank ceil(P * count / 100).
    ``weight`` names a column with the number of values that each row represents. Keys must not be null.
    """
    if not all(0 < percent <= 100 for percent in percents.values()):
        raise ValueError("percents must be above 0 and at most 100")
    value = F.col(value_col)
    bin_index = F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * BINS_PER_E
    ).alias("_bin")
    row_weight = (F.col(weight) if weight else F.lit(1)).alias("_copies")
    binned = materialize(
        df.filter(value.isNotNull()).select(*keys, value_col, row_weight, bin_index)
    )
    bin_window = Window.partitionBy(*keys, "_bin", "_name").orderBy(value_col)
    return (
        lookup_join(
            binned,
            materialize(_find_percentile_bins(binned, keys, percents)),
            [*keys, "_bin"],
        )
        .select(*binned.columns, "count", F.inline("_wanted"))
        .groupBy(*keys, "_bin", "count", "_name", "_rank_in_bin", value_col)
        .agg(F.sum("_copies").alias("_copies"))
        .withColumn("_reached", F.sum("_copies").over(bin_window))
        .filter(F.col("_reached") >= F.col("_rank_in_bin"))
        .groupBy(*keys, "count")
        .agg(
            *[
                F.min(F.when(F.col("_name") == name, value)).alias(name)
                for name in percents
            ]
        )
    )


def _find_percentile_bins(
    binned: DataFrame, keys: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Return the bins containing a percentile. ``_wanted`` lists each percentile's name and rank within the bin."""
    running_window = Window.partitionBy(*keys).orderBy("_bin")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = [
        F.struct(
            F.lit(name).alias("_name"),
            (nearest_rank(percent, F.col("count")) - F.col("_below")).alias(
                "_rank_in_bin"
            ),
        )
        for name, percent in percents.items()
    ]
    return (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum("_copies").alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(running_window) - F.col("_size"),
                "count": F.sum("_size").over(group_window),
            }
        )
        .withColumn(
            "_wanted",
            F.filter(
                F.array(*ranks),
                lambda rank: rank["_rank_in_bin"].between(1, F.col("_size")),
            ),
        )
        .filter(F.size("_wanted") > 0)
        .select(*keys, "_bin", "count", "_wanted")
    )
