"""Exact substring deduplication using suffix arrays that each fit in one task.

A corpus-wide suffix array is too expensive to build in parallel, and only suffixes with a common prefix of
``min_bytes`` matter. Suffixes are therefore partitioned by the minimizer of their first ``min_bytes``: the
lowest-hash substring of about a third of that length. Each task sorts the suffixes of many minimizers' excerpts
together, and expands intervals on their Burrows-Wheeler transform until the common prefixes reach ``min_bytes``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from bucketlens.llm.arrays import (
    GOLDEN_RATIO_64,
    rolling_hashes,
    run_bounds,
    sliding_minima,
)
from bucketlens.llm.burrows_wheeler import compute_lcp_array, suffix_array
from bucketlens.llm.repeats import (
    HOT_ANCHOR_THRESHOLD,
    SHARD_BYTES,
    Excerpts,
    RepeatFinder,
    remove_repeats,
)
from bucketlens.llm.units import Bytes, sliding_uint64_view

_WINDOW_BATCH_SIZE = 1 << 15
_TERMINATOR, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    common_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that repeats within or across documents.

    All occurrences are removed, including overlapping ones. Matches are computed on the original input and never
    cross documents. Returns one row per input row: its id, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (``stop`` is exclusive) and ``kept``, the remaining bytes. ``kept`` is binary because a span may end inside a
    multi-byte character. Other columns are ignored, regardless of name.

    Null text is treated as empty, and long text is not truncated. Ids may be null or duplicated: every row is a
    separate document, so duplicate rows count as repeats of each other. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    result = remove_repeats(
        docs,
        _SuffixIntervals(min_bytes),
        id_column,
        text_column,
        shard_bytes,
        common_anchor,
    )
    return result.toDF(id_column, "n_bytes", "n_removed", "spans", "kept")


@dataclass(frozen=True)
class _SuffixIntervals(RepeatFinder):
    window: int
    units = Bytes

    def probes(self, texts: Bytes) -> tuple[np.ndarray, np.ndarray]:
        minimizers = self._all_excerpts(texts).anchors
        return minimizers, minimizers

    def excerpts(
        self, texts: Bytes, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> Excerpts:
        excerpts = self._all_excerpts(texts)
        has_repeated_anchor = lookup_counts(excerpts.anchors) > 0
        return Excerpts(*(field[has_repeated_anchor] for field in excerpts))

    def compare(
        self, excerpts: Bytes, anchors: np.ndarray, anchor_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ends = excerpts.firsts + excerpts.lengths
        symbols = (
            np.frombuffer(excerpts.buffer, np.uint8, ends[-1] + 1).astype(np.uint16)
            + _FIRST_BYTE
        )
        symbols[ends] = _SEPARATOR
        symbols[-1] = _TERMINATOR

        suffixes = suffix_array(symbols)
        match_idx = np.flatnonzero(
            compute_lcp_array(symbols[suffixes - 1], self.window) == self.window
        )
        is_repeated = np.zeros(len(symbols), bool)
        is_repeated[suffixes[match_idx]] = is_repeated[suffixes[match_idx - 1]] = True
        starts = excerpts.window_starts(self.window)
        starts = starts[is_repeated[starts]]
        return starts, starts + self.window

    def _all_excerpts(self, texts: Bytes) -> Excerpts:
        """Return the runs of windows that share a minimizer, clipped to the text that contains it."""
        window_count = len(texts.buffer) - 7 - self.window
        if window_count <= 0:
            empty = np.empty(0, np.int64)
            return Excerpts(empty, empty, empty.view(np.uint64), empty)
        batches = [
            self._minimizers(texts.buffer, offset)
            for offset in range(0, window_count, _WINDOW_BATCH_SIZE)
        ]
        first_windows, positions, hashes = map(np.concatenate, zip(*batches))
        run_starts = run_bounds(positions)[:-1]
        first_windows = first_windows[run_starts]
        positions = positions[run_starts]
        hashes = hashes[run_starts]

        text_idx = texts.text_of(positions)
        starts = np.maximum(first_windows, texts.firsts[text_idx])
        stops = np.minimum(
            np.append(first_windows[1:], window_count) - 1 + self.window,
            (texts.firsts + texts.lengths)[text_idx],
        )
        fits_window = stops - starts >= self.window
        return Excerpts(
            starts[fits_window],
            stops[fits_window],
            hashes[fits_window],
            positions[fits_window],
        )

    def _minimizers(
        self, buffer: bytes, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each minimizer's first window, position and hash for the batch of windows at ``offset``."""
        minimizer_length = 1 << max(self.window // 3, 1).bit_length() - 1
        load_bytes = min(minimizer_length, 8)
        uint64_view = sliding_uint64_view(buffer)[
            offset : offset + _WINDOW_BATCH_SIZE + self.window - load_bytes
        ]
        hashes = (
            rolling_hashes(
                uint64_view & (1 << 8 * load_bytes) - 1, minimizer_length, load_bytes
            )
            * GOLDEN_RATIO_64
        )

        position_bits = (_WINDOW_BATCH_SIZE + self.window).bit_length()
        sort_keys = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = sliding_minima(sort_keys, self.window - minimizer_length + 1)
        first_windows = run_bounds(min_keys)[:-1]
        positions = (min_keys[first_windows] & (1 << position_bits) - 1).astype(
            np.int64
        )
        return first_windows + offset, positions + offset, hashes[positions]
