"""Distributed dominance sums: for each interval, the total weight of the intervals it strictly contains.

Both endpoints are range-partitioned into strips that fit in one task. A nested interval either starts in the same
strip as the enclosing one, or otherwise ends in the same strip, or shares neither. The first two cases are summed
within strips. The third is solved recursively on pairs of strips, of which there are far fewer, so the recursion
stays shallow at any input size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketlens.functions.numbers import integer_divide
from bucketlens.operators.lookup import lookup_join
from bucketlens.sources.scratch import materialize
from bucketlens.sources.shipping import ship_library

#: Number of intervals a task holds in memory at a time. Does not affect results.
STRIP_ROWS = 1 << 16

_CELL_KEYS = ["_first_strip", "_last_strip"]


def nested_sums(
    intervals: DataFrame, weights: Sequence[str], extent: int, *, per_end: int = 1
) -> DataFrame:
    """Add ``nested_NAME`` for each integer column in ``weights``, summed over the strictly contained intervals.

    ``first`` and ``last`` must be integers in ``[0, extent)``, with at most ``per_end`` intervals per value of either.
    """
    ship_library(intervals.sparkSession)
    strip_width = max(STRIP_ROWS // per_end, 2)
    sum_cols = [f"nested_{name}" for name in weights]
    strip_ids = dict(
        zip(
            _CELL_KEYS,
            [
                integer_divide(F.col(endpoint), strip_width)
                for endpoint in ("first", "last")
            ],
        )
    )
    df = intervals.withColumns(strip_ids)
    if extent > strip_width:
        df = materialize(df)
        n_strips = -(-extent // strip_width)
        cells = (
            df.groupBy(_CELL_KEYS)
            .agg(*[F.sum(name) for name in weights])
            .toDF("first", "last", *weights)
        )
        cell_sums = (
            nested_sums(cells, weights, n_strips, per_end=n_strips)
            .drop(*weights)
            .toDF(*_CELL_KEYS, *sum_cols)
        )
        df = lookup_join(df, materialize(cell_sums), _CELL_KEYS)
        df = _add_within_strips(df, "_last_strip", "_first_strip", weights)
    else:
        df = df.withColumns(dict.fromkeys(sum_cols, F.lit(0).cast("long")))
    return _add_within_strips(df, "_first_strip", "first", weights).select(
        *intervals.columns, *sum_cols
    )


def _add_within_strips(
    df: DataFrame, strip_col: str, start: str, weights: Sequence[str]
) -> DataFrame:
    """Add the weights of rows with the same ``strip_col``, a greater ``start`` and a smaller ``last``."""

    def add_strip_sums(table: pa.Table) -> pa.Table:
        table = table.sort_by([(start, "descending"), ("last", "descending")])
        sums = _dominance_sums(
            table["last"].to_numpy(), np.column_stack([table[name] for name in weights])
        )
        updates = {
            f"nested_{name}": table[f"nested_{name}"].to_numpy() + delta
            for name, delta in zip(weights, sums.T)
        }
        return pa.table(dict(zip(table.column_names, table.columns)) | updates)

    return df.groupBy(strip_col).applyInArrow(add_strip_sums, df.schema)


def _dominance_sums(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row, sum the ``weights`` of the preceding rows with a lower value.

    Each pair is counted once, at the most significant bit where the ranks of its values differ.
    """
    ranks = np.unique(values, return_inverse=True)[1]
    sums = np.zeros_like(weights)
    for bit in range(int(ranks.max()).bit_length()):
        order = np.argsort(ranks >> bit + 1, kind="stable")
        prefixes = ranks[order] >> bit + 1
        is_bit_set = (ranks[order] >> bit & 1)[:, None]
        lower_weights = weights[order] * (1 - is_bit_set)
        exclusive_cumsum = np.cumsum(lower_weights, axis=0) - lower_weights
        sums[order] += (
            exclusive_cumsum - exclusive_cumsum[np.searchsorted(prefixes, prefixes)]
        ) * is_bit_set
    return sums
