"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Spark builds a histogram of piece lengths, whose size is bounded by the capacity. From it, ``bin_plan`` plans the
whole corpus at once: it fixes the provably dominant sets and packs the rest with best-fit decreasing. Spark then
ranks the pieces within each length and joins them to the plan's slots.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketlens.functions.numbers import integer_divide
from bucketlens.llm.bin_plan import BinPattern, best_fit_decreasing, fix_dominant_sets
from bucketlens.llm.rows import unwrap_columns, wrap_columns
from bucketlens.session import get_shuffle_partitions
from bucketlens.sources.scratch import materialize

# A slot assigns pieces ``first_rank`` to ``last_rank`` of one length to consecutive sequences, ``times`` per sequence.
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "slot_length",
            "first_rank",
            "last_rank",
            "times",
            "first_sequence",
            "first_offset",
        ],
        pa.int64(),
    )
)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2_048, *, length_column: str = "length"
) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Every row is a separate piece, including duplicates, and pieces of equal length are assigned in no particular
    order. Other columns pass through; existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input
    returns no rows. A piece whose length is null or outside 1 to ``capacity`` gets nulls in both columns.
    """
    materialized = materialize(
        wrap_columns(
            pieces,
            size=F.zeroifnull(length_column),
            place=F.monotonically_increasing_id(),
        )
    )
    size = F.col("size")
    histogram = dict(
        materialized.filter(size.between(1, capacity)).groupBy(size).count().collect()
    )
    fixed, remainder = fix_dominant_sets(histogram, capacity)
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(fixed + best_fit_decreasing(remainder, capacity))
    )

    matches_slot = (size == F.col("slot_length")) & F.col("rank").between(
        F.col("first_rank"), F.col("last_rank")
    )
    index_in_slot = F.col("rank") - F.col("first_rank")
    assigned = (
        _rank_within_size(materialized)
        .join(F.broadcast(slots), matches_slot, "left")
        .withColumns(
            {
                "sequence_id": F.col("first_sequence")
                + integer_divide(index_in_slot, F.col("times")),
                "offset": F.col("first_offset") + index_in_slot % F.col("times") * size,
            }
        )
    )
    return unwrap_columns(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its pieces' concatenated ``ids`` and their start ``offsets``.

    Unassigned pieces are dropped, so the data collected per group is bounded by the capacity.
    """
    assigned = packed.filter(F.col("sequence_id").isNotNull())
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    return assigned.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def _rank_within_size(pieces: DataFrame) -> DataFrame:
    """Add each piece's 1-based ``rank`` among pieces of the same size.

    Sizes are always skewed, especially towards full-length pieces. Each size is therefore salted into groups that
    are ranked in parallel, then offset by the cumulative row count of the preceding groups.
    """
    salted_key = ["size", "lane"]
    salted = pieces.withColumn(
        "lane",
        F.pmod(F.xxhash64("place"), F.lit(get_shuffle_partitions(pieces.sparkSession))),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("lane")
    ) - F.col("count")
    offsets = (
        salted.groupBy(salted_key)
        .count()
        .select(*salted_key, preceding_count.alias("before"))
    )
    local_rank = F.row_number().over(Window.partitionBy(salted_key).orderBy("place"))
    # A shuffled join leaves the rows partitioned as the window needs them, so both share one shuffle.
    return salted.join(offsets.hint("shuffle_hash"), salted_key).withColumn(
        "rank", F.col("before") + local_rank
    )


def _build_slot_table(patterns: list[BinPattern]) -> pa.Table:
    """Build one row per pattern and length. Each length adds only a few patterns, so capacity bounds the row count."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for contents, bin_count in patterns:
        offset = 0
        for length, per_bin in contents:
            rows.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + per_bin * bin_count,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += per_bin * bin_count
            offset += per_bin * length
        sequence_id += bin_count
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_SCHEMA.names, row)) for row in rows], _SLOT_SCHEMA
    )
