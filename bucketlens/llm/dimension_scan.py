"""Scan inverted lists one block of dimensions at a time, pruning candidates early with a hypothesis test.

After a random rotation, the first ``d`` of ``D`` dimensions hold a Beta-distributed fraction of any squared distance.
A partial distance can therefore reject a candidate as farther than the current k-th best. This is ADSampling (Gao and
Long, SIGMOD 2023) on vectors stored in column blocks, with the tail bound of Dasgupta and Gupta (2003).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from bucketlens.llm.arrays import concat_ranges, run_bounds

_CANDIDATE_BATCH_SIZE = 128

# Rotated vectors are float32. This tolerance prevents rounding errors from pruning tied candidates.
_ROUNDING_TOLERANCE = 1e-4


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


@dataclass(frozen=True)
class RotatedSpace:
    """A random ``rotation``, and the rotated unit ``centroids`` of the inverted lists."""

    rotation: np.ndarray
    centroids: np.ndarray
    block_width: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, block_width: int, seed: int
    ) -> RotatedSpace:
        """Run spherical k-means on ``sample`` until the mean cosine similarity improves by less than 1e-3."""
        rng = np.random.default_rng(seed)
        rotation, upper_triangular = np.linalg.qr(
            rng.standard_normal((sample.shape[1],) * 2)
        )
        rotation *= np.sign(np.diag(upper_triangular))
        points = np.unique(
            (sample / l2_norms(sample)[:, None] @ rotation).astype(np.float32), axis=0
        )
        space = cls(rotation, rng.permutation(points)[:num_lists], block_width)
        prev_similarity = -np.inf
        while True:
            assignments = space.nearest_list(points)
            similarity = (points * space.centroids[assignments]).sum(axis=1).mean()
            if similarity < prev_similarity + 1e-3:
                return space
            sums = np.zeros_like(space.centroids)
            np.add.at(sums, assignments, points)
            nonzero = l2_norms(sums) > 0
            space.centroids[nonzero], prev_similarity = (
                sums[nonzero] / l2_norms(sums[nonzero])[:, None],
                similarity,
            )

    @property
    def dimensions(self) -> int:
        return len(self.rotation)

    @property
    def block_bounds(self) -> np.ndarray:
        """The dimension indices at which vectors are split into column blocks."""
        return np.arange(self.block_width, self.dimensions, self.block_width)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and rotate ``vectors``, so that squared distance equals ``2 - 2 * cosine``."""
        return (vectors / l2_norms(vectors)[:, None] @ self.rotation).astype(np.float32)

    def nearest_list(self, rotated: np.ndarray) -> np.ndarray:
        chunks = np.array_split(rotated, len(rotated) // 1_024 + 1)
        return np.concatenate(
            [(chunk @ self.centroids.T).argmax(axis=1) for chunk in chunks]
        )

    def lists_by_nearness(self, rotated: np.ndarray) -> np.ndarray:
        return np.argsort(-rotated @ self.centroids.T, axis=1, kind="stable")

    def write_blocks(self, vectors: np.ndarray) -> bytes:
        return b"".join(
            block.tobytes()
            for block in np.hsplit(self.rotate(vectors), self.block_bounds)
        )

    def read_blocks(self, buffer: bytes) -> list[np.ndarray]:
        values = np.frombuffer(buffer, np.float32)
        num_rows = len(values) // self.dimensions
        return [
            block.reshape(num_rows, -1)
            for block in np.split(values, num_rows * self.block_bounds)
        ]

    def critical_shares(self, significance: float) -> list[float]:
        """Return the squared-distance fraction exceeded after each block with probability at most ``significance``."""
        grid = np.linspace(0, 1, 2_001)[1:-1]
        thresholds = []
        for dim_ratio in self.block_bounds / self.dimensions:
            divergence = dim_ratio * np.log(dim_ratio / grid) + (
                1 - dim_ratio
            ) * np.log((1 - dim_ratio) / (1 - grid))
            is_significant = (grid > dim_ratio) & (
                np.exp(-self.dimensions / 2 * divergence) < significance
            )
            thresholds.append(grid[is_significant].min(initial=1.0))
        return [*thresholds, 1.0]


@dataclass(frozen=True)
class Vectors:
    """Vectors and their ``ids``, stored both as ``originals`` and as rotated column ``blocks``."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]


def scan_top_k(
    corpus: Vectors,
    list_ids: np.ndarray,
    queries: Vectors,
    probes: np.ndarray,
    k: int,
    thresholds: list[float],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` matches in its probed lists, as query indices, row indices and cosine scores.

    ``corpus`` must be sorted by ``list_ids``. ``probes`` is a mask with one row per query and one column per list.
    """
    best_rows = np.zeros((len(probes), k), np.int64)
    best_scores = np.full((len(probes), k), -np.inf)
    query_norms = l2_norms(queries.originals)
    corpus_norms = l2_norms(corpus.originals)
    bounds = run_bounds(
        list_ids,
        concat_ranges(0, np.diff(run_bounds(list_ids))) // _CANDIDATE_BATCH_SIZE,
    )
    for start, end in zip(bounds, bounds[1:]):
        active_queries = np.flatnonzero(probes[:, list_ids[start]])
        sq_radii = 2 - 2 * best_scores[:, -1]
        query, row = _prune_candidates(
            corpus.blocks,
            np.arange(start, end),
            queries.blocks,
            active_queries,
            sq_radii,
            thresholds,
        )
        not_self = corpus.ids[row] != queries.ids[query]
        query, row = query[not_self], row[not_self]
        dot_products = (queries.originals[query] * corpus.originals[row]).sum(axis=1)
        scores = dot_products / (query_norms[query] * corpus_norms[row])

        affected_queries = np.unique(query)
        query = np.append(query, np.repeat(affected_queries, k))
        row = np.append(row, best_rows[affected_queries])
        scores = np.append(scores, best_scores[affected_queries])
        order = np.lexsort((corpus.ids[row], -scores, query))
        top_k = order[run_bounds(query[order])[:-1, None] + np.arange(k)]
        best_rows[affected_queries], best_scores[affected_queries] = (
            row[top_k],
            scores[top_k],
        )
    found = np.isfinite(best_scores)
    return np.nonzero(found)[0], best_rows[found], best_scores[found]


def _prune_candidates(
    corpus_blocks: list[np.ndarray],
    rows: np.ndarray,
    query_blocks: list[np.ndarray],
    active_queries: np.ndarray,
    sq_radii: np.ndarray,
    thresholds: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) pairs that pass every pruning test. Only the first block is read for all pairs."""
    left = query_blocks[0][active_queries]
    right = corpus_blocks[0][rows]
    partial_dist = (
        (left * left).sum(axis=1)[:, None]
        + (right * right).sum(axis=1)
        - 2 * left @ right.T
    )
    query, row = np.nonzero(
        partial_dist
        <= sq_radii[active_queries, None] * thresholds[0] + _ROUNDING_TOLERANCE
    )
    query, row, partial_dist = (
        active_queries[query],
        rows[row],
        partial_dist[query, row],
    )
    for query_block, corpus_block, threshold in zip(
        query_blocks[1:], corpus_blocks[1:], thresholds[1:]
    ):
        difference = query_block.take(query, axis=0) - corpus_block.take(row, axis=0)
        partial_dist += np.einsum("ij,ij->i", difference, difference)
        unpruned = np.flatnonzero(
            partial_dist <= sq_radii[query] * threshold + _ROUNDING_TOLERANCE
        )
        query = query[unpruned]
        row = row[unpruned]
        partial_dist = partial_dist[unpruned]
    return query, row
