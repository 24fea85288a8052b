"""Passage deduplication using fixed-size blocks as anchors.

Every text is split into non-overlapping blocks of half a window, so that each window contains a complete block.
Only these blocks are indexed. The rolling hash at every word of the corpus probes the index, and each hit is
extended word by word in both directions. The extensions of adjacent hits overlap and merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketlens.llm.arrays import (
    segment_ids,
    concat_ranges,
    rolling_hashes,
    run_bounds,
    sliding_minima,
)
from bucketlens.llm.repeats import (
    HOT_ANCHOR_THRESHOLD,
    SHARD_BYTES,
    Excerpts,
    RepeatFinder,
    remove_repeats,
)
from bucketlens.llm.units import Words


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    common_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` consecutive words that repeats within or across documents.

    All occurrences are removed, including the first, and matches are computed on the original input. Returns one
    row per input row: its id, ``n_words``, ``n_removed``, the removed ``spans`` (word offsets, ``stop`` is exclusive)
    and ``text``, the remaining words joined by single spaces. Other columns are ignored, regardless of name.

    Null or empty text has no words, and long text is not truncated. Ids may be null or duplicated: every row is a
    separate document, so duplicate rows count as repeats of each other. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    result = remove_repeats(
        docs,
        _BlockAnchors(min_words),
        id_column,
        text_column,
        shard_bytes,
        common_anchor,
    )
    return result.withColumn("kept", F.col("kept").cast("string")).toDF(
        id_column, "n_words", "n_removed", "spans", "text"
    )


@dataclass(frozen=True)
class _BlockAnchors(RepeatFinder):
    window: int
    units = Words

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a complete block, regardless of alignment."""
        return (self.window + 1) // 2

    def probes(self, texts: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes = rolling_hashes(texts.hashes(), self.block)
        block_counts = texts.lengths // self.block
        block_starts = np.repeat(
            texts.firsts, block_counts
        ) + self.block * concat_ranges(0, block_counts)
        return hashes[texts.window_starts(self.block)], hashes[block_starts]

    def excerpts(
        self, texts: Words, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> Excerpts:
        """Return excerpts for the windows whose indexed block has a hit, since only those can repeat.

        Each window is anchored on its lowest-hash hit, so a passage shared by many texts needs only a few
        excerpts even though it has a hit at every word.
        """
        hashes = rolling_hashes(texts.hashes(), self.block)
        is_hit = lookup_counts(hashes) > 0
        starts = texts.window_starts(self.window)
        block_starts = (
            starts + -concat_ranges(0, texts.window_counts(self.window)) % self.block
        )
        starts = starts[is_hit[block_starts]]

        sort_keys = np.where(is_hit, hashes >> 33, 1 << 31) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchor_starts = (
            sliding_minima(sort_keys, self.window - self.block + 1)[starts] & 0xFFFFFFFF
        ).astype(np.int64)
        bounds = run_bounds(anchor_starts, starts - np.arange(len(starts)))
        first, last = bounds[:-1], bounds[1:] - 1
        return Excerpts(
            starts[first],
            starts[last] + self.window,
            hashes[anchor_starts[first]],
            anchor_starts[first],
        )

    def compare(
        self, excerpts: Words, anchors: np.ndarray, anchor_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend all hits of an anchor at once by refining them into equivalence classes, word by word.

        Two hits share a window if the block and their matching words on its left and right cover a full window.
        """
        excerpt_count = len(anchors)
        max_extension = self.window - self.block
        # One row per excerpt, aligned on the anchor. Each row is padded with a unique code so padding never matches.
        words = np.repeat(
            np.arange(excerpt_count)[:, None], self.block + 2 * max_extension, axis=1
        )
        words[
            segment_ids(excerpts.lengths),
            concat_ranges(max_extension - anchor_offsets, excerpts.lengths),
        ] = (
            excerpts.codes() + excerpt_count
        )
        before, block, after = np.split(
            words.T, [max_extension, max_extension + self.block]
        )

        block_classes = reduce(_refine_classes, block)
        left_classes = list(
            accumulate(before[::-1], _refine_classes, initial=block_classes)
        )
        right_classes = list(accumulate(after, _refine_classes, initial=block_classes))
        match_starts = []
        for left_extension, (left, right) in enumerate(
            zip(left_classes, reversed(right_classes))
        ):
            classes = _refine_classes(left, right)
            match_starts.append(
                (excerpts.firsts + anchor_offsets - left_extension)[
                    np.bincount(classes)[classes] > 1
                ]
            )
        starts = np.concatenate(match_starts)
        return starts, starts + self.window


def _refine_classes(classes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Split the equivalence ``classes`` so that members of a class also have equal ``codes``."""
    return np.unique(classes << 32 | codes, return_inverse=True)[1]
