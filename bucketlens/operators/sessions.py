"""Sessionization: splitting a key's activity wherever it is inactive for longer than a given gap.

Time is bucketed into cells as wide as the gap. All spans that start within one cell belong to the same session,
so rows are reduced to cells by an ordinary partial aggregation. The window over a key then processes one row per
cell, regardless of how many requests the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketlens.functions.times import floor_to
from bucketlens.operators.lookup import lookup_join
from bucketlens.sources.scratch import materialize


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], gap: int, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge spans from ``start_time`` to ``end_time`` that are at most ``gap`` seconds apart.

    A span may be a single request or a previously computed session. The columns in ``sums`` are summed per session.
    """
    return (
        _aggregate_cells(spans, keys, gap, sums)
        .groupBy(*keys, "session")
        .agg(*_session_aggregates(sums))
        .drop("session")
    )


def label_sessions(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add a ``session`` ID to each span, for non-additive metrics such as distinct counts.

    A session's ID is its first cell, so only its later cells need a lookup. Keys
    must not be null.
    """
    spans = materialize(spans.withColumn("_cell", floor_to(F.col("start_time"), gap)))
    continuation_cells = _aggregate_cells(spans, keys, gap).filter(
        F.col("session") != F.col("_cell")
    )
    session_lookup = materialize(continuation_cells.select(*keys, "_cell", "session"))
    labelled = lookup_join(spans, session_lookup, [*keys, "_cell"], "left")
    return labelled.withColumn("session", F.coalesce("session", "_cell")).drop("_cell")


def _aggregate_cells(
    spans: DataFrame, keys: Sequence[str], gap: int, sums: Sequence[str] = ()
) -> DataFrame:
    if gap < 1:
        raise ValueError("the gap must be at least one second")
    time_window = Window.partitionBy(*keys).orderBy("_cell")
    prev_max_end = F.max("end_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(F.col("start_time") - prev_max_end > gap, F.lit(True))
    return (
        spans.groupBy(*keys, floor_to(F.col("start_time"), gap).alias("_cell"))
        .agg(*_session_aggregates(sums))
        .withColumn("session", F.when(is_session_start, F.col("_cell")))
        .withColumn("session", F.max("session").over(time_window))
    )


def _session_aggregates(sums: Sequence[str]) -> list[Column]:
    bounds = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]
    return bounds + [F.sum(name).alias(name) for name in sums]
