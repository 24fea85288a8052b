"""Tests for word- and byte-level substring deduplication, checked against brute-force sliding window counts."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bucketlens.llm.burrows_wheeler import compute_lcp_array, suffix_array
from bucketlens.llm.queries import query_repeated_passages, query_repeated_strings
from bucketlens.llm.repeated_bytes import remove_repeated_strings
from bucketlens.llm.repeated_words import remove_repeated_passages
from tests.comparison import executed_plan
from tests.costs import measured
from tests.llm.corpora import (
    frame,
    make_edge_case_corpus,
    random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(sequences, window):
    """Yield ``(length, removed_count, removed_spans, kept_tokens)`` for each sequence of words or bytes."""
    ngram_lists = [
        [tokens[i : i + window] for i in range(len(tokens) - window + 1)]
        for tokens in sequences
    ]
    counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    for tokens, ngrams in zip(sequences, ngram_lists):
        is_removed = np.zeros(len(tokens), bool)
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                is_removed[i : i + window] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(tokens)), is_removed.__getitem__)
            if removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield len(tokens), int(is_removed.sum()), spans, [
            t for t, removed in zip(tokens, is_removed) if not removed
        ]


def without_passages(documents, window):
    results = brute_force([tuple(split_words(text)) for _, text in documents], window)
    return [
        (doc_id, *stats, " ".join(kept_words))
        for (doc_id, _), (*stats, kept_words) in zip(documents, results)
    ]


def without_strings(documents, window):
    results = brute_force([(text or "").encode() for _, text in documents], window)
    return [
        (doc_id, *stats, bytes(kept_bytes))
        for (doc_id, _), (*stats, kept_bytes) in zip(documents, results)
    ]


def collect_rows(df):
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row[4]) for row in df.collect()
    )


OPERATORS = pytest.mark.parametrize(
    "operator, expected, window",
    [
        (remove_repeated_passages, without_passages, 35),
        (remove_repeated_strings, without_strings, 200),
    ],
    ids=["words", "bytes"],
)


@OPERATORS
@pytest.mark.parametrize(
    "layout",
    [{}, {"shard_bytes": 20_000, "common_anchor": 3}],
    ids=["default", "spread"],
)
def test_edge_case_rows_match_brute_force(spark, operator, expected, window, layout):
    documents = make_edge_case_corpus()
    result = operator(
        with_conflicting_columns(frame(spark, documents)), window, **layout
    )
    assert collect_rows(result) == Counter(expected(documents, window))


@OPERATORS
@pytest.mark.parametrize("short", [1, 2, 9, 12, 30])
def test_short_windows_over_two_word_vocabulary_match_brute_force(
    spark, operator, expected, window, short
):
    rng = random.Random(short)
    documents = [
        (doc_id, random_text(rng, rng.randrange(50), vocabulary=2))
        for doc_id in range(40)
    ]
    result = operator(frame(spark, documents), short, common_anchor=20)
    assert collect_rows(result) == Counter(expected(documents, short))


@OPERATORS
def test_heavily_duplicated_rows_match_brute_force_with_minimal_shuffle(
    spark, operator, expected, window
):
    rng = random.Random(4)
    duplicated_text = random_text(rng, 60)
    documents = [
        (1, f"{random_text(rng, 20)} {duplicated_text}"),
        (2, random_text(rng, 50)),
        (3, "too short"),
    ]
    documents += (
        [(None, duplicated_text)] * 9_000
        + [(3, "too short")] * 4_098
        + [(4, None)] * 2_000
    )
    with measured(spark) as metrics:
        rows = collect_rows(
            operator(frame(spark, documents), window, shard_bytes=20_000)
        )
    assert rows == Counter(expected(documents, window))
    assert metrics.shuffled < 500


def test_passage_one_word_below_window_is_kept_at_every_offset(spark):
    documents = []
    for offset in range(36):
        for length in (34, 35):
            passage = [f"p{offset}.{length}.{i}" for i in range(length)]
            prefix = [f"l{offset}.{length}.{i}" for i in range(offset)]
            documents += [
                (length, " ".join([*prefix, *passage, "end"])),
                (length, " ".join(["begin", *passage])),
            ]
    removed_counts_df = (
        remove_repeated_passages(frame(spark, documents))
        .select("doc_id", "n_removed")
        .distinct()
    )
    assert sorted(removed_counts_df.collect()) == [(34, 0), (35, 35)]


@OPERATORS
@pytest.mark.parametrize(
    "documents", [[], [(1, None)], [(1, "short")]], ids=["no rows", "null", "short"]
)
def test_handles_empty_null_and_short_input(
    spark, operator, expected, window, documents
):
    assert collect_rows(operator(frame(spark, documents))) == Counter(
        expected(documents, window)
    )


def test_corpus_is_scanned_once(spark, data_dir):
    assert (
        executed_plan(query_repeated_passages(spark, data_dir)).count("FileScan") == 1
    )


def test_queries_return_sha256_of_deduplicated_text(spark, data_root):
    input_dir = f"{data_root}/sf0.001"
    table = pq.read_table(f"{input_dir}/documents.parquet")
    documents = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert sorted(query_repeated_passages(spark, input_dir).collect()) == sorted(
        (*fields, sha256(text.encode()).hexdigest())
        for *fields, _, text in without_passages(documents, 35)
    )
    assert sorted(query_repeated_strings(spark, input_dir).collect()) == sorted(
        (*fields, len(spans), sha256(data).hexdigest())
        for *fields, spans, data in without_strings(documents, 200)
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 257]), max_size=80), st.integers(1, 12))
def test_suffix_and_lcp_arrays_match_brute_force(body, limit):
    text = [*body, 0]
    order = sorted(range(len(text)), key=lambda i: text[i:])
    lcp_lengths = [
        next(n for n in range(len(text)) if text[a + n] != text[b + n])
        for a, b in zip(order, order[1:])
    ]
    symbols = np.array(text, np.uint16)
    suffixes = suffix_array(symbols)
    assert suffixes.tolist() == order
    assert compute_lcp_array(symbols[suffixes - 1], limit).tolist() == [
        0,
        *(min(n, limit) for n in lcp_lengths),
    ]
