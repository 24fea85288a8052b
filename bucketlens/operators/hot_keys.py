"""Detection of hot keys (keys with too many rows for one task), so that skew handling applies only to them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is hot if it has more rows than this, and more than ``1 / MAX_HOT_KEYS`` of all rows.
MIN_SHARD_ROWS = 5_000

#: Upper bound on the number of hot keys for any input, which makes them safe to collect and broadcast.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The number of ``shards`` that each hot key needs, indexed by key hash.

    A hash collision with a hot key only causes unnecessary sharding and never affects results.
    """

    keys: Sequence[str]
    shards: dict[int, int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        *,
        one_in: int = MAX_HOT_KEYS,
        min_rows: int = 0,
    ) -> HotKeys:
        """Detect hot keys by counting rows per key. ``df`` should be materialized, since the caller reads it again.

        A lower ``one_in`` or a higher ``min_rows`` than the defaults gives fewer hot keys and larger shards.
        """
        counts = df.groupBy(F.xxhash64(*keys)).count()
        relative_threshold = df.agg(F.count("*")).scalar() / min(one_in, MAX_HOT_KEYS)
        rows_per_shard = F.greatest(
            relative_threshold, F.lit(max(min_rows, MIN_SHARD_ROWS))
        )
        hot_keys = counts.withColumn("count", F.col("count") / rows_per_shard).filter(
            F.col("count") > 1
        )
        return cls(
            keys,
            {key_hash: math.ceil(shards) for key_hash, shards in hot_keys.collect()},
        )

    def __bool__(self) -> bool:
        return bool(self.shards)

    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(list(self.shards))

    def with_shard_count(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the shard count of each row's key, which is 1 unless the key is hot."""
        if not self.shards:
            return df.withColumn(output_col, F.lit(1))
        pairs = F.arrays_zip(
            F.lit(list(self.shards)).cast("array<long>"),
            F.lit(list(self.shards.values())),
        )
        lookup = (
            df.sparkSession.range(1)
            .select(F.inline(pairs))
            .toDF("_key_hash", output_col)
        )
        joined = df.withColumn("_key_hash", F.xxhash64(*self.keys)).join(
            F.broadcast(lookup), "_key_hash", "left"
        )
        return joined.select(
            *df.columns, F.coalesce(output_col, F.lit(1)).alias(output_col)
        )
