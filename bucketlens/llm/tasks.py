"""Helpers for passing text to Python tasks in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bucketlens.llm.arrays import run_bounds, slices_by_weight

#: Bytes of text to process at once, small enough for the derived arrays to fit in the CPU caches.
WORKING_BYTES = 1 << 19

#: Arrow batch size limit in bytes within ``small_batches``. A row that exceeds it is not split.
BATCH_BYTES = 1 << 21

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit.

    By default, text batches reach tens of megabytes. The JVM and the Python worker each hold several off-heap
    copies, and their allocators retain that memory for the lifetime of the executor.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = WORKING_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` in each. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer ``keys`` so that no group spans two batches.

    Unlike a grouped map, this yields thousands of small groups per batch. The caller must bound the group size.
    """
    pending = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = run_bounds(*[combined[key].to_numpy() for key in keys])[
                -2
            ]
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    yield from pending
