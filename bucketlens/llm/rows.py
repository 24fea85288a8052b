"""Helpers for passing wide input rows through an operator without column name collisions and with minimal shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketlens.session import get_shuffle_partitions

#: Name of the struct column in which ``wrap_columns`` nests the input columns.
ROW_COLUMN = "row"

#: Maximum number of 64-bit words (one per row) in the ``split_by_keys`` bitmap, regardless of input size.
BITMAP_WORDS = 1 << 20

_REPEAT_CHUNK_SIZE = 1 << 12


def wrap_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns of ``df`` in the ``ROW_COLUMN`` struct to avoid name collisions, then add ``columns``."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *[value.alias(name) for name, value in columns.items()],
    )


def unwrap_columns(wrapped_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Restore the wrapped columns and append ``extra_columns``, which replace any columns of the same name."""
    if not extra_columns:
        return wrapped_df.select(f"{ROW_COLUMN}.*")
    row_fields = [
        name
        for name in wrapped_df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in extra_columns
    ]
    return wrapped_df.select(
        *[F.col(ROW_COLUMN)[name].alias(name) for name in row_fields], *extra_columns
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key definitely is not.

    Only the first result needs to be shuffled for a join. Membership is tested against a size-capped broadcast
    bitmap of key hashes. Beyond about ten million keys, false positives increase until this degrades to a regular join.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(bitmap_df, is_bit_set, "semi"), df.join(
        bitmap_df, is_bit_set, "anti"
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its positive count and drop ``count_column``. Large counts are split across tasks."""
    count = F.col(count_column)
    chunk_start = F.col("_first")
    chunks_df = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_REPEAT_CHUNK_SIZE)))
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    copy_index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + _REPEAT_CHUNK_SIZE, count) - 1)
    )
    return repartitioned_df.withColumn("_copy", copy_index).drop(
        count_column, "_first", "_copy"
    )


def nulls_last(value: Column | str) -> Column:
    """Build a struct sort key that orders nulls last. Its ``value`` field holds the original value."""
    return F.named_struct(F.lit("missing"), F.isnull(value), F.lit("value"), value)
