"""Tests for the similarity join, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from bucketlens.llm import near_copies
from bucketlens.llm.cores import is_close
from bucketlens.llm.minhash import Similarity
from bucketlens.llm.near_copies import drop_near_duplicates, similarity_classes
from bucketlens.llm.queries import query_similarity_classes, read_documents
from bucketlens.llm.tiles import deal_tiles
from bucketlens.operators import components
from tests.llm.corpora import (
    apply_random_edits,
    frame,
    make_edge_case_corpus,
    random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(documents):
    """Return ``(doc_id, class_id, class_size, link_count)`` per document, using exact Jaccard similarity."""
    word_lists = [split_words((text or "").lower()) for _, text in documents]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    classes = [{row} for row in range(len(shingle_sets))]
    link_counts = Counter()
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update([a, b])
            merged = classes[a] | classes[b]
            for row in merged:
                classes[row] = merged
    ids = [doc_id for doc_id, _ in documents]
    class_ids = [
        min((ids[row] for row in members if ids[row] is not None), default=None)
        for members in classes
    ]
    return [
        (ids[row], class_ids[row], len(classes[row]), link_counts[row])
        for row in range(len(ids))
    ]


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(2)
    template = random_text(rng, 150)
    chain = [random_text(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    boundary_words = [f"e{i}" for i in range(104)]
    texts = [
        *(apply_random_edits(rng, template, rng.randrange(4)) for _ in range(60)),
        *chain,
        template.upper(),
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    return [*make_edge_case_corpus(), *enumerate(texts, start=1_000)]


def test_classes_and_links_across_tiles_match_brute_force(
    spark, documents, as_if_huge, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 500)
    expected = brute_force(documents)
    assert [link_count for *_, link_count in expected[-3:]] == [1, 1, 0]
    result = similarity_classes(
        with_conflicting_columns(frame(spark, documents)), block_texts=4
    )
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@pytest.fixture
def dealt_texts(monkeypatch):
    """Record the number of text rows each join distributes to tiles."""
    counts = []

    def deal_tiles_spy(planned_df, *columns):
        tiles = deal_tiles(planned_df, *columns)
        if "text" in columns:
            counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_copies, "deal_tiles", deal_tiles_spy)
    return counts


def test_dense_near_duplicate_cluster_is_compared_only_with_outliers(
    spark, dealt_texts
):
    rng = random.Random(5)
    template = random_text(rng, 120)
    texts = [apply_random_edits(rng, template, 1) for _ in range(400)]
    documents = list(
        enumerate(
            [
                *texts,
                *texts[:5],
                *(apply_random_edits(rng, template, 2) for _ in range(6)),
            ]
        )
    )
    expected = brute_force(documents)
    assert len({link_count for *_, link_count in expected}) > 3
    assert (
        sorted(similarity_classes(frame(spark, documents), block_texts=8).collect())
        == expected
    )
    assert dealt_texts[0] < 2 * len(documents)


@pytest.mark.parametrize(
    "threshold, size", list(product([0.5, 0.8, 1.0], [0, 1, 40, 97]))
)
def test_sets_close_to_centre_are_pairwise_similar_in_worst_case(threshold, size):
    centre = np.arange(size)
    edits = list(product(range(min(size, 30) + 1), range(0, 60, 3)))
    variants = [np.arange(n_removed, size + n_added) for n_removed, n_added in edits]
    close_sets = [
        shingles for shingles in variants if is_close(threshold, shingles, centre)
    ]
    assert bool(close_sets) == (threshold < 1 and size > 0)
    for a, b in product(
        [set(s.tolist()) for s in close_sets],
        [set((size - 1 - s).tolist()) for s in close_sets],
    ):
        assert len(a & b) >= threshold * len(a | b)


def test_long_chain_is_verified_per_bucket(spark, dealt_texts):
    words = [f"c{i}" for i in range(6_000)]
    documents = [
        (start, " ".join(words[start : start + 104])) for start in range(0, 5_000, 10)
    ]
    assert sorted(
        similarity_classes(frame(spark, documents), block_texts=4).collect()
    ) == brute_force(documents)
    bands, _ = Similarity().banding
    assert dealt_texts[0] < bands * len(documents)


def test_drop_near_duplicates_keeps_one_row_per_class(spark, documents):
    docs = with_conflicting_columns(frame(spark, documents))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    row_counts = Counter(
        (class_id, size) for _, class_id, size, _ in brute_force(documents)
    )
    expected = [
        class_id
        for (class_id, size), n_rows in row_counts.items()
        for _ in range(n_rows // size)
    ]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(expected)


def test_query_matches_brute_force_on_realistic_documents(spark, data_dir):
    documents = read_documents(spark, data_dir).select("doc_id", "text").collect()
    assert sorted(query_similarity_classes(spark, data_dir).collect()) == sorted(
        brute_force(documents)
    )


def test_empty_table(spark):
    assert similarity_classes(frame(spark, [])).count() == 0


@pytest.mark.parametrize(
    "kept_words, least, most", [(84, 2_000, 2_000), (54, 0, 5)], ids=["0.8", "0.5"]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    kept_words, least, most
):
    rng, similarity = random.Random(3), Similarity()
    full_texts = [random_text(rng, 104, 10**9) for _ in range(2_000)]
    texts = full_texts + [" ".join(text.split()[:kept_words]) for text in full_texts]
    buckets, signatures = similarity.sketch(
        similarity.shingles(pa.array(texts).cast(pa.binary()))
    )
    candidates = np.flatnonzero((buckets[:2_000] == buckets[2_000:]).any(axis=1))
    assert len(candidates) > 1_000
    assert (
        least
        <= len(similarity.prune(signatures, candidates, candidates + 2_000)[0])
        <= most
    )
