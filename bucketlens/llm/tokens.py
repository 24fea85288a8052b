"""Tokenize documents and split the token ids into chunks that each fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bucketlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
)
from bucketlens.llm.tasks import rebatch_by_size, utf8
from bucketlens.llm.units import WHITE_SPACE, Words
from bucketlens.sources.shipping import ship_library

#: NumPy dtype of token ids stored in a binary column.
TOKEN_ID_DTYPE = np.dtype("<u4")

#: By default, each Python worker caches token ids for ``2**CACHE_BITS`` words. Cache size does not affect results.
CACHE_BITS = 20

# Each entry fills one 64-byte cache line: the word with its trailing space, its token count and its token ids.
_KEY_BYTES, _MOST_IDS = 24, 9
_CACHE_ENTRY_DTYPE = np.dtype(
    [
        ("key", "<u8", _KEY_BYTES // 8),
        ("count", TOKEN_ID_DTYPE),
        ("ids", TOKEN_ID_DTYPE, _MOST_IDS),
    ]
)
_WORDS_PER_TEXT = 128
_SEPARATOR = b"`"


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_file: str,
    max_length: int = 2_048,
    *,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    cache_bits: int = CACHE_BITS,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and split sequences longer than ``max_length`` into chunks.

    Returns the document id, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids``
    (a ``TOKEN_ID_DTYPE`` array as bytes). ``tokenizer_file`` is a local ``tokenizers`` file, which is broadcast.

    Null or empty text produces one chunk containing only ``end_id``. Rows with null or duplicate ids are processed
    too. Other columns are ignored regardless of name, and empty input produces no rows.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    ship_library(docs_df.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(
            _SharedTokenizer(file.read(), cache_bits)
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            ids, counts = broadcast_tokenizer.value.encoder.encode(batch["text"])
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            chunk_counts = -(-counts // max_length)
            doc_indices = segment_ids(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            lengths = np.minimum(
                counts[doc_indices] - chunk_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": lengths,
                    "ids": [
                        chunk.tobytes()
                        for chunk in np.split(ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )

    texts_df = docs_df.select(
        F.col(id_column).alias("id"), utf8(text_column).alias("text")
    )
    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_column
    )


class Encoder:
    """Tokenizes batches of texts.

    A tokenizer that ignores whitespace encodes a word the same way in any context. In that case, words are looked
    up in a fixed-size, direct-mapped cache, and only cache misses are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str, cache_bits: int = CACHE_BITS) -> None:
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            np.zeros(1 << cache_bits, _CACHE_ENTRY_DTYPE)
            if self._ignores_white_space()
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        if self._cache is None:
            return self._tokenize(texts.to_pylist())
        words = Words(texts)
        keys, fits_key = words.prefixes(_KEY_BYTES)
        slots = (
            mix64(
                (keys[:, 2] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64
                + keys[:, 0]
            )
            % len(self._cache)
        ).astype(np.intp)
        entries = self._cache.take(slots)
        key_diff = entries["key"] ^ keys
        misses = np.flatnonzero(
            ((key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2]) != 0) | ~fits_key
        )

        uncached_words = pa.array(
            words.cut(misses, misses + 1), pa.large_binary()
        ).dictionary_encode()
        new_ids, new_counts = self._tokenize_words(
            uncached_words.dictionary.to_pylist()
        )
        id_buffer = np.concatenate(
            [entries.view(TOKEN_ID_DTYPE), new_ids, np.zeros(_MOST_IDS, TOKEN_ID_DTYPE)]
        )
        stride = _CACHE_ENTRY_DTYPE.itemsize // TOKEN_ID_DTYPE.itemsize
        starts = np.arange(len(slots)) * stride + stride - _MOST_IDS
        counts = entries["count"].astype(np.int64)
        starts[misses] = (
            len(slots) * stride + lengths_to_offsets(new_counts)[uncached_words.indices]
        )
        counts[misses] = new_counts[uncached_words.indices]

        cacheable = misses[fits_key[misses] & (counts[misses] <= _MOST_IDS)]
        new_entries = np.empty(len(cacheable), _CACHE_ENTRY_DTYPE)
        new_entries["key"], new_entries["count"] = keys[cacheable], counts[cacheable]
        new_entries["ids"] = id_buffer[starts[cacheable, None] + np.arange(_MOST_IDS)]
        self._cache.put(slots[cacheable], new_entries)
        return id_buffer.take(concat_ranges(starts, counts)), np.diff(
            lengths_to_offsets(counts)[lengths_to_offsets(words.lengths)]
        )

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), np.fromiter(
            map(len, ids), np.int64, len(ids)
        )

    def _tokenize_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in batches joined by a rare separator, which is cheaper than tokenizing each word alone.

        If the separator's token id also occurs within a word, fall back to per-word tokenization for that batch.
        """
        results, (separator_ids, _) = [self._tokenize([])], self._tokenize([_SEPARATOR])
        for start in range(0, len(words), _WORDS_PER_TEXT):
            batch = words[start : start + _WORDS_PER_TEXT]
            ids, _ = self._tokenize([(b" %b " % _SEPARATOR).join([*batch, b""])])
            if len(separator_ids) == 1 and len(
                word_ends := np.flatnonzero(ids == separator_ids)
            ) == len(batch):
                results.append(
                    (ids[ids != separator_ids], np.diff(word_ends, prepend=-1) - 1)
                )
            else:
                results.append(self._tokenize(batch))
        return tuple(map(np.concatenate, zip(*results)))

    def _ignores_white_space(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if self._tokenizer.pre_tokenizer is None or any(
            set(token) & set(WHITE_SPACE) for token in added_tokens
        ):
            return False
        probe_words = ["It", "'", "s", "1", "2,", ".", "new", "\u0301é", "語"]
        expected_ids, _ = self._tokenize([word.encode() for word in probe_words])
        probe_texts = [
            whitespace.join(["", *probe_words, "", ""]).encode()
            for whitespace in WHITE_SPACE
        ]
        return all(
            np.array_equal(self._tokenize([text])[0], expected_ids)
            for text in probe_texts
        )


@dataclass
class _SharedTokenizer:
    """Broadcast value that lazily creates one encoder per Python worker.

    All of a job's tasks on that worker share the encoder's cache. It is released with the broadcast when the worker
    moves on to other work.
    """

    definition: str
    cache_bits: int

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.definition, self.cache_bits)
