"""A projection that blocks predicate pushdown so that its columns are evaluated exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` so that downstream filters reuse the computed values instead of re-evaluating them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions. Header lookups
    dominate the cost of a scan, and pushdown would evaluate each of them two to four times per row. Filters
    are not pushed through a generator, so each row passes through a single-row generator in the same codegen
    stage. Apply filters on source columns before this call, so they are still pushed down to the Parquet reader.
    """
    selected = df.select(*columns)
    return selected.select(F.inline(F.array(F.struct(*selected.columns))))
