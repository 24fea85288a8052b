"""Simulated hit rates for a cache in front of the download service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.operators.dominance import nested_sums
from bucketlens.operators.lookup import lookup_join
from bucketlens.operators.running import preceding_maxima, rank_rows
from bucketlens.plans.parsing import read_downloads
from bucketlens.plans.requests import all_non_empty, is_served, select_timed_downloads
from bucketlens.sources.scratch import materialize

_OBJECT_KEYS = ["uid", "key"]
_SORT_KEYS = ["time", "datetime", *_OBJECT_KEYS]
_BLOCK_BITS = 16


def cache_hit_curve(
    downloads: DataFrame, *, least_power: int = 20, greatest_power: int = 50
) -> DataFrame:
    """Return the request and byte hit rates of a simulated LRU cache for each cache size.

    Cache sizes are the powers of two in the given range. A request is a hit if its *reuse distance* fits in the
    cache. That is the total size of the distinct objects requested since the previous request for the same object,
    including the object itself. It is computed exactly for every request because object sizes are so skewed that
    sampling would miss the few objects that fill the cache.
    """
    served = select_timed_downloads(
        downloads.filter(is_served()), "datetime", *_OBJECT_KEYS, "fsize"
    )
    requests = materialize(
        served.filter(all_non_empty(*_OBJECT_KEYS) & (F.col("fsize") > 0))
        .groupBy(_SORT_KEYS)
        .agg(F.count("*").alias("copies"), F.max("fsize").alias("fsize"))
    )
    copies, size = F.col("copies"), F.col("size")
    objects = materialize(
        requests.groupBy(_OBJECT_KEYS).agg(
            F.max("fsize").alias("size"), F.sum(copies - 1).alias("immediate_repeats")
        )
    )
    requests_with_size = lookup_join(
        requests.select(_SORT_KEYS), objects.select(*_OBJECT_KEYS, size), _OBJECT_KEYS
    )
    reuse_distances = (
        _compute_reuse_distances(materialize(requests_with_size), greatest_power)
        .select("distance", size, F.lit(1).alias("copies"))
        .union(objects.select(size, size, "immediate_repeats"))
        .union(objects.select(F.lit(float("inf")), size, F.lit(1)))
    )

    capacities = [2**power for power in range(least_power, greatest_power + 1)]
    min_capacity = F.coalesce(
        *[F.when(F.col("distance") <= capacity, capacity) for capacity in capacities]
    ).alias("needs")
    totals_by_min_capacity = reuse_distances.groupBy(min_capacity).agg(
        F.sum(copies).alias("copies"),
        F.sum(copies * size.cast("double")).alias("bytes"),
    )
    curve_points = [
        F.struct(
            F.lit(capacity).cast("long").alias("cache_bytes"),
            F.zeroifnull(F.sum(copies)).alias("requests"),
            *[
                (
                    F.sum(
                        F.when(F.col("needs") <= capacity, F.col(weight)).otherwise(0)
                    )
                    / F.sum(weight)
                ).alias(metric)
                for metric, weight in {
                    "hit_share": "copies",
                    "byte_hit_share": "bytes",
                }.items()
            ],
        )
        for capacity in capacities
    ]
    return totals_by_min_capacity.agg(F.array(*curve_points).alias("curve")).select(
        F.inline("curve")
    )


def _compute_reuse_distances(requests: DataFrame, greatest_power: int) -> DataFrame:
    """Return the ``size`` and reuse ``distance`` of every request except the first for each object.

    The distance is the total bytes requested since the object's previous request, minus the bytes of reuse
    intervals nested in between. Sizes are split into high and low bits so the sums stay exact in 64 bits.
    Sizes above the largest cache size are equivalent, so they are capped just above it.
    """
    low_bits = greatest_power // 2
    capped_size = F.least("size", F.lit(2**greatest_power + 1))
    size_parts = {
        "high": F.shiftright(capped_size, low_bits),
        "low": capped_size % 2**low_bits,
    }
    running_sums = {f"{name}_so_far": part for name, part in size_parts.items()}
    ranked = rank_rows(requests, [], _SORT_KEYS, **running_sums)
    position = F.col("position")
    with_previous = preceding_maxima(
        ranked,
        _OBJECT_KEYS,
        F.shiftright(position, _BLOCK_BITS),
        [position],
        previous=F.struct(position, *running_sums),
    )
    reuse_intervals = with_previous.filter(F.col("previous").isNotNull()).select(
        F.col("previous.position").alias("first"),
        position.alias("last"),
        "size",
        *[part.alias(name) for name, part in size_parts.items()],
        *[
            (F.col(f"{name}_so_far") - F.col(f"previous.{name}_so_far")).alias(
                f"all_{name}"
            )
            for name in size_parts
        ],
    )
    high, low = (F.col(f"all_{name}") - F.col(f"nested_{name}") for name in size_parts)
    distance = high * float(2**low_bits) + low
    return nested_sums(reuse_intervals, list(size_parts), requests.count() + 1).select(
        "size", distance.alias("distance")
    )


def query_cache_hit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit rates for cache sizes from 1 MiB to 1 PiB."""
    return cache_hit_curve(read_downloads(spark, data_dir))
