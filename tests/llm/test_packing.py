"""Tests that sequence packing preserves token pieces and the dominance reduction preserves the optimal bin count."""

import math
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bucketlens.llm.bin_plan import BinPattern, best_fit_decreasing, fix_dominant_sets
from bucketlens.llm.packing import assemble_sequences, pack_pieces
from bucketlens.llm.queries import (
    TOKENIZER,
    packing_manifest,
    query_packed_pieces,
    read_documents,
)
from bucketlens.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    tokenize_and_split,
    tokenizer_path,
)
from tests.llm.corpora import frame, make_edge_case_corpus, with_conflicting_columns

CAPACITY = 30


@cache
def tokenizer(name=TOKENIZER):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder_with_a_tiny_cache(name):
    return Encoder(tokenizer(name).to_str(), cache_bits=4)


def chunk_documents(documents, max_length):
    for doc_id, text in documents:
        ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece = np.array(ids[start : start + max_length], TOKEN_ID_DTYPE)
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


@cache
def fewest_bins(items):
    if not items:
        return 0
    first, *others = items
    subsets = (
        subset
        for size in range(len(items))
        for subset in set(combinations(others, size))
    )
    remainders = (
        Counter(others) - Counter(subset)
        for subset in subsets
        if first + sum(subset) <= CAPACITY
    )
    return 1 + min(
        fewest_bins(tuple(sorted(remainder.elements()))) for remainder in remainders
    )


def expand_bin_patterns(patterns):
    return [
        [length for length, n in contents for _ in range(n)]
        for contents, n_bins in patterns
        for _ in range(n_bins)
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(4, CAPACITY), max_size=10))
def test_fixed_sets_belong_to_an_optimal_packing(items):
    fixed, remainder = fix_dominant_sets(Counter(items), CAPACITY)
    remaining_items = sorted(Counter(remainder).elements())
    assert sorted(sum(expand_bin_patterns(fixed), remaining_items)) == sorted(items)
    assert all(sum(contents) <= CAPACITY for contents in expand_bin_patterns(fixed))
    assert len(expand_bin_patterns(fixed)) + fewest_bins(
        tuple(remaining_items)
    ) == fewest_bins(tuple(sorted(items)))


def test_fixes_all_occurrences_of_dominant_singles_pairs_and_triples():
    large_n = 10**12
    fixed, remainder = fix_dominant_sets(
        {29: 2, 21: large_n, 9: large_n, 12: 1, 10: 1, 7: 1}, CAPACITY
    )
    assert fixed == [
        BinPattern(((29, 1),), 2),
        BinPattern(((21, 1), (9, 1)), large_n),
        BinPattern(((12, 1), (10, 1), (7, 1)), 1),
    ]
    assert remainder == {}
    assert fix_dominant_sets({4: 9}, CAPACITY) == ([], {4: 9})


@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_batched_best_fit_matches_per_item_reference(items):
    loads = []
    for item in sorted(items, reverse=True):
        loads.append(0)
        loads[
            loads.index(max(load for load in loads if load + item <= CAPACITY))
        ] += item
    bins = expand_bin_patterns(best_fit_decreasing(Counter(items), CAPACITY))
    assert sorted(map(sum, bins)) == sorted(filter(None, loads))
    assert sorted(sum(bins, [])) == sorted(items)


FRAGMENTS = [
    " ",
    "\n",
    "\u00a0",
    "\u0085",
    "\x00" * 12,
    "'s",
    "<|endoftext|>",
    "a" * 11,
    *"İΣJ7`\u030c",
]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoder_matches_full_text_tokenization(name, texts):
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder_with_a_tiny_cache(name).encode(
        pa.array([text.encode() for text in texts])
    )
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, as_if_huge):
    documents = [*make_edge_case_corpus(), (70, "a " * 63), (71, "a " * 64)]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(frame(spark, documents)), tokenizer_path(TOKENIZER), 64
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    restored = [
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in rows
    ]
    assert Counter(restored) == Counter(chunk_documents(documents, 64))
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(len(row.ids) for row in sequences.values()) == 4 * 64


def test_handles_invalid_piece_lengths_and_empty_input(spark):
    packed_df = pack_pieces(
        spark.createDataFrame([(None,), (0,), (9,), (8,)], "length long"), 8
    )
    assert set(packed_df.collect()) == {
        (None, None, None),
        (0, None, None),
        (9, None, None),
        (8, 0, 0),
    }
    assert assemble_sequences(packed_df.selectExpr("*", "X'07' AS ids")).collect() == [
        (0, b"\x07", [0])
    ]
    assert packing_manifest(frame(spark, [])).count() == 0


def test_query_packs_all_tokens_with_low_padding_overhead(spark, data_dir):
    documents = read_documents(spark, data_dir).select("doc_id", "text").collect()
    rows = query_packed_pieces(spark, data_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in chunk_documents(documents, 2_048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert len({row.sequence_id for row in rows}) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 2_048
    )
