"""Word shingling, MinHash signatures and candidate pruning for Jaccard similarity.

The pruning rule is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012) on one-byte MinHash values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from bucketlens.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_ids,
    rolling_hashes,
    run_bounds,
    mix64,
)
from bucketlens.llm.units import Words

SIGNATURE_VALUES = 192
_VALUES_PER_STEP = 32
_MAX_BAND_VALUES = 192
_SHINGLE_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class Similarity:
    """Similarity criterion: a Jaccard ``threshold`` over shingles of ``shingle_words`` consecutive words.

    ``tolerance`` is both the probability that a pair exactly at the threshold shares no LSH bucket, and the pruning
    cutoff: a pair with a lower posterior probability of reaching the threshold is dropped without verification.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    ignore_case: bool = True
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and shingles must have words"
            )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        if self.ignore_case:
            lowercased = [
                text.decode(errors="replace").lower().encode()
                for text in texts.to_pylist()
            ]
            texts = pa.array(lowercased, pa.large_binary())
        words = Words(texts)
        word_hashes = words.hashes()
        shingle_hashes = mix64(rolling_hashes(word_hashes, self.shingle_words))
        shingle_sets = []
        for start, length in zip(words.firsts.tolist(), words.lengths.tolist()):
            if length < self.shingle_words:
                shingle_sets.append(
                    rolling_hashes(
                        np.append(GOLDEN_RATIO_64, word_hashes[start : start + length]),
                        length + 1,
                    )
                )
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : start + length - self.shingle_words + 1]
                )
                shingle_sets.append(sorted_hashes[run_bounds(sorted_hashes)[:-1]])
        return shingle_sets

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-band LSH buckets and the MinHash signatures, with one row per shingle set.

        The two use different hash functions, so that sharing a bucket does not bias the signature comparison.
        """
        num_bands, rows_per_band = self.banding
        hash_ids = np.arange(
            1, num_bands * rows_per_band + SIGNATURE_VALUES + 1, dtype=np.uint64
        )
        multipliers = mix64(hash_ids * GOLDEN_RATIO_64).astype(np.uint32) | 1
        minhashes = np.full(
            (len(shingle_sets), len(hash_ids)), np.iinfo(np.uint32).max, np.uint32
        )
        for minhash, shingles in zip(minhashes, shingle_sets):
            hashes32 = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    minhash,
                    (hashes32[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(
                        axis=0
                    ),
                    out=minhash,
                )
        values = mix64(hash_ids << 32 | minhashes)
        buckets = (
            values[:, SIGNATURE_VALUES:]
            .reshape(len(shingle_sets), num_bands, rows_per_band)
            .sum(axis=2)
        )
        return buckets.view(np.int64), values[:, :SIGNATURE_VALUES].astype(np.uint8)

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally and return the row pairs that have enough matches at every step."""
        matches = np.zeros(len(left), np.int64)
        for num_compared, min_matches in self.matches_needed.items():
            chunk = signatures[:, num_compared - _VALUES_PER_STEP : num_compared]
            matches += (chunk[left] == chunk[right]).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and rows per band, chosen to be as selective as the hash budget allows."""

        def bands_needed(rows: int) -> int:
            return math.ceil(
                math.log(self.tolerance)
                / math.log(max(1 - self.threshold**rows, self.tolerance))
            )

        rows_per_band = max(
            (
                rows
                for rows in range(1, 17)
                if rows * bands_needed(rows) <= _MAX_BAND_VALUES
            ),
            default=1,
        )
        return bands_needed(rows_per_band), rows_per_band

    @cached_property
    def matches_needed(self) -> dict[int, int]:
        """Minimum matches for a posterior ``P(similarity >= threshold) >= tolerance``, by number of values compared.

        The prior is uniform. Values match with probability equal to the similarity, or else collide 1 time in 256.
        """
        bin_edges = np.linspace(0, 1, 2_001)
        match_prob = 1 - (1 - (bin_edges[:-1] + bin_edges[1:]) / 2) * 255 / 256
        min_matches = {}
        for num_compared in range(
            _VALUES_PER_STEP, SIGNATURE_VALUES + 1, _VALUES_PER_STEP
        ):
            matches = np.arange(num_compared + 1)[:, None]
            likelihood = np.exp(
                matches * np.log(match_prob)
                + (num_compared - matches) * np.log1p(-match_prob)
            )
            posterior = likelihood[:, bin_edges[1:] >= self.threshold].sum(
                axis=1
            ) / likelihood.sum(axis=1)
            min_matches[num_compared] = int(np.argmax(posterior >= self.tolerance))
        return min_matches


def jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of the given pairs of ``sets`` using incidence matrix products."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    doc_freq = np.diff(run_bounds(elements[order]))
    rows = segment_ids(sizes)[order[np.repeat(doc_freq > 1, doc_freq)]]
    columns = segment_ids(doc_freq[doc_freq > 1])

    intersection_sizes = np.zeros(len(left))
    bounds = run_bounds(columns // _COLUMN_BATCH_SIZE)
    for start, end in zip(bounds, bounds[1:]):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right]
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
