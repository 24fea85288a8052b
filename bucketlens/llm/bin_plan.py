"""Bin packing over a histogram of item lengths.

Items of equal length are interchangeable, so the reduction and best-fit steps both process identical bins in bulk.
Their running time and the size of the plan depend only on the capacity, not on the number of items.

The reduction is procedure MTRP of Martello and Toth, "Lower bounds and reduction procedures for the bin packing
problem" (1990).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A packing pattern shared by ``bins`` identical bins, with ``contents`` as (item length, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def fix_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items that are part of an optimal packing, and a histogram of the remaining items.

    A dominant set stays dominant when items are removed, so it is fixed as many times as the item counts allow.
    Doing so can make another set dominant, so the passes repeat until nothing changes.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed, prev_num_fixed = [], -1
    while len(fixed) > prev_num_fixed:
        prev_num_fixed = len(fixed)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (dominant_items := _find_dominant_items(counts, length)) is not None
            ):
                contents = Counter([length, *map(int, dominant_items)])
                num_bins = int(
                    min(counts[item] // per_bin for item, per_bin in contents.items())
                )
                counts[list(contents)] -= num_bins * np.array(list(contents.values()))
                fixed.append(BinPattern(tuple(contents.items()), num_bins))
    return fixed, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack items longest first, placing each in the fullest bin that can hold it."""
    by_free_space: list[tuple[int, BinPattern]] = [
        (capacity, BinPattern((), sum(histogram.values())))
    ]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern = by_free_space.pop(
                bisect_left(by_free_space, (length,))
            )
            # A bin remains the best fit for items of this length until it runs out of space.
            per_bin = min(free_space // length, remaining)
            num_bins = min(pattern.bins, remaining // per_bin)
            insort(
                by_free_space,
                (
                    free_space - per_bin * length,
                    BinPattern((*pattern.contents, (length, per_bin)), num_bins),
                ),
            )
            if num_bins < pattern.bins:
                insort(
                    by_free_space,
                    (free_space, BinPattern(pattern.contents, pattern.bins - num_bins)),
                )
            remaining -= per_bin * num_bins
    return [pattern for _, pattern in by_free_space if pattern.contents]


def _find_dominant_items(counts: np.ndarray, length: int) -> list[int] | None:
    """Return the items that form a dominant feasible set with an item of ``length``, or None if no set is found."""
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), other_counts.clip(max=3))
    if not len(candidates):
        return []
    largest = candidates[-1]
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two items fit. For each candidate, find the largest preceding one that fits with it.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_idx])[pair_idx >= 0].max() <= largest:
        return [largest]
    if pair_idx[-1] < 0:
        return None
    second = candidates[pair_idx[-1]]
    larger = candidates[candidates > second]
    return (
        [largest, second] if len(larger) < 2 or larger[:2].sum() > free_space else None
    )
