"""Tests for nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from bucketlens.llm.dimension_scan import RotatedSpace
from bucketlens.llm.neighbours import (
    build_index,
    nearest_neighbours,
    probes_for_recall,
    select_valid_vectors,
)
from bucketlens.llm.queries import query_nearest_embeddings
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, query_ids, k):
    """Return the exact top-k as ``{(query_id, rank, neighbour_id): cosine}``, given vectors keyed by ID."""
    unit_vectors = {
        key: np.array(vector, float) / math.hypot(*vector)
        for key, vector in vectors.items()
    }
    scores = {}
    for query_id in query_ids:
        ranked = sorted(
            (-(unit_vectors[query_id] * v).sum(), key)
            for key, v in unit_vectors.items()
            if key != query_id
        )
        scores |= {
            (query_id, rank, key): -neg_score
            for rank, (neg_score, key) in enumerate(ranked[:k], start=1)
        }
    return scores


def as_scores(df):
    return {tuple(row[:3]): row.score for row in df.collect()}


def test_recall_on_realistic_embeddings(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = brute_force(vectors, [key for key in vectors if key % 50 == 0], 5)
    actual = as_scores(query_nearest_embeddings(spark, f"{data_root}/sf0.1"))
    assert len(actual) == len(expected)
    assert len(
        {key[::2] for key in actual} & {key[::2] for key in expected}
    ) >= 0.9 * len(expected)


def test_handles_invalid_rows_and_duplicate_vectors_spanning_shards(spark):
    rng = np.random.default_rng(1)
    vectors = {key: rng.standard_normal(20).tolist() for key in range(-20, 130)}
    vectors |= {key: vectors[0] for key in range(200, 280)} | {
        300: [2.0**700] * 20,
        301: [2.0**-700] * 20,
    }
    invalid = [
        None,
        [],
        [0.0] * 20,
        [1.0] * 7,
        *([1.0] * 19 + [bad] for bad in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [
        *vectors.items(),
        (1, vectors[1]),
        (None, vectors[2]),
        *enumerate(invalid, start=400),
    ]
    valid_df = select_valid_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    index = build_index(valid_df, shard_rows=16, block_width=8)
    neighbours_df = nearest_neighbours(
        index, valid_df, 3, probes=100, significance=1e-9
    )
    assert as_scores(neighbours_df) == pytest.approx(
        brute_force(vectors, vectors, 3), abs=1e-14
    )
    assert max(len(row.ids) // 8 for row in index.shards.collect()) < 40


@pytest.mark.parametrize("count", [0, 1, 4])
def test_handles_fewer_than_k_candidates(spark, count):
    vectors = dict(
        enumerate([[1.0, 0.0], [-1.0, 0.1], [0.2, 1.0], [0.1, -1.0]][:count])
    )
    valid_df = select_valid_vectors(
        spark.createDataFrame(list(vectors.items()), SCHEMA)
    )
    neighbours_df = nearest_neighbours(
        build_index(valid_df), valid_df, 5, probes=count // 4 or None
    )
    assert as_scores(neighbours_df) == pytest.approx(brute_force(vectors, vectors, 5))


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(
        rng.standard_normal((30, 32)), 30, axis=0
    ) + 0.1 * rng.standard_normal((900, 32))
    valid_df = select_valid_vectors(
        spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    )
    assert probes_for_recall(build_index(valid_df), valid_df, 5) <= 4


def test_pruning_respects_significance_level_and_rejects_distant_candidates():
    rng = np.random.default_rng(3)
    space = RotatedSpace.fit(rng.standard_normal((10, 128)), 1, 32, seed=0)
    # Before rotation, each difference vector is nonzero only in the leading dimensions.
    differences = space.rotate(
        np.pad(rng.standard_normal((20_000, 32)), [(0, 0), (0, 96)])
    )
    partial_sq_distances = np.cumsum(differences**2, axis=1)[:, space.block_bounds - 1]
    critical_values = space.critical_shares(0.01)[:-1]
    assert (partial_sq_distances > critical_values).mean(axis=0).max() < 0.01
    assert (3 * partial_sq_distances[:, 0] > critical_values[0]).mean() > 0.9
