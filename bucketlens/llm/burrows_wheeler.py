"""Longest common prefix (LCP) array construction from a Burrows-Wheeler transform (BWT).

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013), processing the queue one full level at a time and stopping at a threshold.
"""

from __future__ import annotations

import numpy as np

from bucketlens.llm.arrays import concat_ranges

_SYMBOL_BITS = 9
_FIRST_SYMBOLS = 4


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. Symbols must be below 512, with only the last one 0.

    Uses prefix doubling, dropping each suffix from later rounds as soon as its rank is final.
    """
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_FIRST_SYMBOLS, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for shift in range(_FIRST_SYMBOLS):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]

    ranks = np.empty(size, np.int32)
    tied, positions = np.arange(size), np.arange(size)
    prefix_length = _FIRST_SYMBOLS
    while len(tied):
        keys, tied = _sort_by_key(keys, tied, size.bit_length())
        is_boundary = np.ones(len(tied) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(positions * is_boundary[:-1])
        ranks[tied] = group_ranks
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[unresolved]
        positions = positions[unresolved]
        keys = (
            group_ranks[unresolved] << size.bit_length() | ranks[tied + prefix_length]
        )
        prefix_length *= 2

    suffixes = np.empty(size, np.int64)
    suffixes[ranks] = np.arange(size)
    return suffixes


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Level ``n`` holds intervals of rows that share a prefix of ``n`` symbols. Backward extension of an interval by
    each symbol in its range of ``bwt`` gives intervals for ``n + 1`` symbols. If such an interval is the first to
    end just before a row, that row's LCP is exactly ``n``, and only those intervals are extended further.
    Rows not reached by any level below ``max_lcp`` have an LCP of at least ``max_lcp``.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[by_symbol] = np.arange(size)

    # A symbol's previous and next occurrences identify its first and last occurrence within an interval.
    same_symbol = bwt[by_symbol[1:]] == bwt[by_symbol[:-1]]
    earlier_rows = by_symbol[:-1][same_symbol]
    later_rows = by_symbol[1:][same_symbol]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[later_rows], next_occurrence[earlier_rows] = (
        earlier_rows,
        later_rows,
    )

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[0] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(max_lcp):
        if not len(starts):
            break
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows[prev_occurrence.take(rows) < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence.take(rows) >= np.repeat(ends, widths)]
        # Intervals within a level are disjoint, so their bounds stay aligned when sorted separately.
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        unvisited = np.flatnonzero(lcp.take(ends) == max_lcp)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = level
    return lcp[:size]


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``. Pairs are packed into one int64 if they fit, which sorts several times faster."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)
