"""Many-to-one joins of a skewed fact table with a lookup table that may be too large to broadcast.

The lookup table is measured first. If it fits the session's broadcast threshold, it is broadcast and the
facts are not shuffled. Otherwise each hot key is salted across as many shards as it needs, and only the
lookup rows of hot keys are replicated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketlens.operators.hot_keys import HotKeys
from bucketlens.session import get_shuffle_partitions
from bucketlens.sources.scratch import materialize

_BYTES_PER_VALUE = 16
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}

Joiner = Callable[[DataFrame], DataFrame]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    stored: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Run a skew-aware ``facts.join(lookup, keys, how)`` for a ``lookup`` with at most one row per join key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The lookup is read twice, once to measure its size, so
    materialize it if it is expensive to compute. Set ``stored`` to skip materializing facts that are a plain
    selection from one Parquet table. Set ``bounded`` to skip hot key detection when, by design, no key has more
    rows than one task can handle.
    """
    return prepare_join(
        facts,
        keys,
        how,
        broadcast=fits_broadcast(lookup),
        stored=stored,
        bounded=bounded,
    )(lookup)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured, uncompressed size of ``df`` is within the session's broadcast threshold."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    threshold_bytes = int(amount) * _BYTE_UNITS[unit]
    if threshold_bytes <= 0:
        return False
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in df.columns])
    size_bytes = df.agg(
        F.sum(F.octet_length(row_text) + _BYTES_PER_VALUE * len(df.columns))
    ).first()[0]
    return (size_bytes or 0) <= threshold_bytes


def prepare_join(
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    broadcast: bool,
    reused: ExitStack | None = None,
    stored: bool = False,
    bounded: bool = False,
) -> Joiner:
    """Return a function that joins ``facts`` with a lookup, for algorithms whose lookup changes every iteration.

    ``broadcast`` is the result of ``fits_broadcast`` for lookups of that size. With ``reused``, the facts are
    shuffled and sorted only once, and stay cached until that stack closes. See ``lookup_join`` for other arguments.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    if broadcast:
        return lambda lookup: facts.join(F.broadcast(lookup), list(keys), how)

    facts = facts if stored else materialize(facts)
    hot_keys = None if bounded else HotKeys.of(facts, keys)
    if not hot_keys:
        prepared = _prepare_for_merge_join(facts, keys, reused)
        return lambda lookup: prepared.join(lookup.hint("merge"), list(keys), how)

    # Salt by file position: it distinguishes duplicate rows and, unlike a random salt, is stable across task retries.
    salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    salted = hot_keys.with_shard_count(
        facts.withColumn("_place", salt), "_shards"
    ).select(*facts.columns, F.pmod("_place", "_shards").cast("int").alias("_shard"))
    salted = _prepare_for_merge_join(salted, [*keys, "_shard"], reused)

    def salted_join(lookup: DataFrame) -> DataFrame:
        type_aligned = lookup.withColumns(
            {key: F.col(key).cast(facts.schema[key].dataType) for key in keys}
        )
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias(
            "_shard"
        )
        replicated = hot_keys.with_shard_count(type_aligned, "_shards").select(
            *lookup.columns, shard_ids
        )
        return salted.join(replicated.hint("merge"), [*keys, "_shard"], how).drop(
            "_shard"
        )

    return salted_join


def _prepare_for_merge_join(
    facts: DataFrame, keys: Sequence[str], reused: ExitStack | None
) -> DataFrame:
    """Partition, sort and cache ``facts`` if reused. Lost partitions are recomputed from the materialized table."""
    if reused is None:
        return facts
    cached = (
        facts.repartition(get_shuffle_partitions(facts.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    reused.callback(cached.unpersist)
    return cached
