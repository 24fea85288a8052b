"""Represent a batch of texts as a single indexed sequence of units, either bytes or words."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa

from bucketlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

#: Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

_TO_SPACE = bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE))
_PADDING = b" " * 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Units(ABC):
    """A batch of non-null binary texts, where text ``i`` has ``lengths[i]`` units starting at index ``firsts[i]``."""

    #: Separator inserted between units when they are serialized.
    joiner: bytes
    firsts: np.ndarray
    lengths: np.ndarray

    @abstractmethod
    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the bytes of each ``[start, stop)`` span of units. Spans must be non-empty."""

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each unit position."""
        return np.searchsorted(self.firsts, positions, "right") - 1

    def window_counts(self, width: int) -> np.ndarray:
        return np.maximum(self.lengths - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every sliding window of ``width`` units that fits within a single text."""
        return concat_ranges(self.firsts, self.window_counts(width))


class Bytes(Units):
    """Byte units stored in one ``buffer``. Each text is followed by a space that is not counted in its length."""

    joiner = b""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        values = texts.to_pylist()
        self.lengths = np.fromiter(map(len, values), np.int64, len(values))
        self.firsts = lengths_to_offsets(self.lengths + 1)[:-1]
        self.buffer = b" ".join([*values, _PADDING])

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        return _slices(self.buffer, starts, stops)


class Words(Units):
    """Word units, split on runs of ``WHITE_SPACE`` with no further normalization."""

    joiner = b" "

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        byte_units = Bytes(texts)
        data = np.frombuffer(byte_units.buffer.translate(_TO_SPACE), np.uint8)
        in_word = data != ord(" ")
        after_word = np.roll(in_word, 1) & ~in_word
        bounds = np.searchsorted(
            np.flatnonzero(after_word), np.append(byte_units.firsts, len(data))
        )
        self.firsts = bounds[:-1]
        self.lengths = np.diff(bounds)

        single_spaced = data[in_word | after_word]
        self._buffer = single_spaced.tobytes() + _PADDING
        self._offsets = np.append(0, np.flatnonzero(single_spaced == ord(" ")) + 1)

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        return _slices(self._buffer, self._offsets[starts], self._offsets[stops] - 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word. Hashes are stable across batches."""
        uint64_view = sliding_uint64_view(self._buffer)
        starts = self._offsets[:-1]
        sizes = np.diff(self._offsets) - 1
        hashes = mix64(
            (uint64_view[starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)])
            + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )

        long_words = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = (
            uint64_view[starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[(sizes[word_indices] - offsets).clip(max=8)]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(chunks) + offsets.astype(np.uint64))
        )
        return hashes

    def prefixes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's prefix as a row of uint64 values, plus a mask of the words that fit completely.

        A prefix is the word and its trailing space, truncated or zero-padded to ``width`` bytes.
        """
        sizes = np.diff(self._offsets)
        masks = np.tril(np.full((width + 1, width), 0xFF, np.uint8), -1).view("<u8")
        windows = np.ndarray(
            len(self._buffer), f"V{width}", self._buffer + bytes(width), strides=1
        )
        raw_prefixes = windows[self._offsets[:-1]].view("<u8").reshape(-1, width // 8)
        return raw_prefixes & masks.take(sizes, axis=0, mode="clip"), sizes <= width

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Within this batch, two words share a code if and only if they are equal."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._buffer)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) - 1, buffers
        )
        return words.dictionary_encode().indices.to_numpy()


def sliding_uint64_view(buffer: bytes) -> np.ndarray:
    """Return a uint64 view whose element ``i`` holds the eight bytes starting at offset ``i``."""
    return np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)


def _slices(buffer: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
