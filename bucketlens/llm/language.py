"""Language identification by multinomial naive Bayes over hashed character n-grams.

Tasks count n-grams per language over all labelled texts, and Spark sums the partial counts. The model is a single
matrix of log probabilities, whose size depends on the number of features and languages rather than on the corpus.
For inference it is broadcast, and tasks multiply it by the sparse n-gram counts of each batch of texts.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketlens.llm.arrays import lengths_to_offsets
from bucketlens.llm.tasks import rebatch_by_size, small_batches, utf8
from bucketlens.sources.shipping import ship_library

#: Label for a text whose language cannot be determined.
UNDETERMINED = "und"

#: Maximum size of the model matrix, which is collected and broadcast. Training fails if it would be exceeded.
MAX_MODEL_BYTES = 256 << 20

_LETTER = r"\p{L}"
_CHARACTER_BATCH_SIZE = 1 << 16
_LABEL_BATCH_SIZE = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterNgrams:
    """Character n-grams of length 1 to ``longest``, hashed to ``bits`` bits.

    Letters are lower-cased, and each run of non-letter characters is collapsed to one space.
    """

    longest: int = 4
    bits: int = 18

    def features(
        self, texts: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded-size chunks that sum to the sparse count matrix of ``texts``.

        Each chunk is ``rows, offsets, columns``: the features of text ``rows[i]`` start at ``columns[offsets[i]]``.
        Texts with no letters are omitted.
        """
        code_points, bounds = self._characters(texts)
        for start in range(0, bounds[-1], _CHARACTER_BATCH_SIZE):
            end = min(start + _CHARACTER_BATCH_SIZE, bounds[-1])
            chunk_bounds = bounds.clip(start, end) - start
            rows = np.flatnonzero(np.diff(chunk_bounds))
            hashes = np.ones(end - start, np.uint32)
            for shift in range(self.longest):
                hashes = (
                    hashes ^ hashes >> 15 ^ code_points[start + shift : end + shift]
                ) * _HASH_MULTIPLIER
                columns = (hashes >> 32 - self.bits).astype(np.intp)
                invalid_starts = (bounds[1:, None] - np.arange(1, shift + 1)).ravel()
                columns[
                    invalid_starts[(invalid_starts >= start) & (invalid_starts < end)]
                    - start
                ] = self.unused
                yield rows, chunk_bounds[rows], columns

    @property
    def unused(self) -> int:
        """Index of the extra zero-weight column for n-grams that cross a text boundary."""
        return 1 << self.bits

    def _characters(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        padded = [
            f" {text} " if any(map(str.isalpha, text)) else "" for text in decoded
        ]
        bounds = lengths_to_offsets(
            np.fromiter(map(len, padded), np.int64, len(padded))
        )
        case_folded = _case_folding_table().take(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        is_letter = case_folded != ord(" ")
        is_extra_space = ~(is_letter | np.roll(is_letter, 1))
        is_extra_space[bounds[bounds < len(case_folded)]] = False
        bounds -= np.searchsorted(np.flatnonzero(is_extra_space), bounds)
        return (
            np.append(case_folded[~is_extra_space], np.zeros(self.longest, np.uint32)),
            bounds,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model whose ``log_probabilities`` has one column per feature and one row per language.

    An extra last row is an untrained background class with a uniform distribution over features. It is never
    predicted, but absorbs posterior mass when a text resembles none of the known languages.
    """

    ngrams: CharacterNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its posterior probability for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
            has_features = np.zeros(len(texts), bool)
            for rows, offsets, columns in self.ngrams.features(texts):
                has_features[rows] = True
                for class_log_joint, weights in zip(log_joint, self.log_probabilities):
                    class_log_joint[rows] += np.add.reduceat(
                        weights.take(columns), offsets, dtype=np.float64
                    )
            labels[has_features] = np.array(self.languages, object)[
                log_joint[:-1].argmax(axis=0)[has_features]
            ]
            odds = np.exp(log_joint - log_joint.max(axis=0))
            scores[has_features] = (odds[:-1].max(axis=0) / odds.sum(axis=0))[
                has_features
            ]
        return labels, scores


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    ngrams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full text of every labelled row that contains a letter, including duplicate rows.

    If there are no such rows, the model has no languages. Raises ``ValueError`` if there are so many labels that
    the model would exceed ``MAX_MODEL_BYTES``.
    """
    ship_library(docs.sparkSession)
    labelled = docs.filter(
        F.col(label_column).isNotNull() & F.col(text_column).rlike(_LETTER)
    ).select(
        F.col(label_column).cast("string").alias("label"),
        utf8(text_column).alias("text"),
    )
    max_languages = MAX_MODEL_BYTES // (4 * ngrams.unused) - 1
    doc_counts = dict(
        labelled.groupBy("label").count().orderBy("label").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{label_column} has more than {max_languages} values; use fewer feature bits"
        )
    languages = tuple(doc_counts)

    def to_sparse_batch(label: str, counts: np.ndarray) -> pa.RecordBatch:
        nonzero = np.flatnonzero(counts[:-1])
        return pa.record_batch(
            {
                "cell": languages.index(label) * ngrams.unused + nonzero,
                "count": counts[nonzero],
            }
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(lambda: np.zeros(ngrams.unused + 1, np.int64))
        for batch in batches:
            rows_by_label = defaultdict(list)
            for row, label in enumerate(batch["label"].to_pylist()):
                rows_by_label[label].append(row)
            for label, rows in rows_by_label.items():
                if (
                    label not in counts_by_label
                    and len(counts_by_label) == _LABEL_BATCH_SIZE
                ):
                    yield to_sparse_batch(*counts_by_label.popitem())
                for chunk in rebatch_by_size([batch.take(rows)], "text"):
                    for _, _, columns in ngrams.features(chunk["text"].to_pylist()):
                        np.add.at(counts_by_label[label], columns, 1)
        while counts_by_label:
            yield to_sparse_batch(*counts_by_label.popitem())

    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, count long")
    with small_batches(docs.sparkSession):
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
    counts = np.full((len(languages) + 1, ngrams.unused), smoothing, np.float32)
    counts.ravel()[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    log_probabilities = np.pad(
        np.log(counts / counts.sum(axis=1, keepdims=True)), [(0, 0), (0, 1)]
    )
    return LanguageModel(
        ngrams, languages, np.log([*doc_counts.values(), 1]), log_probabilities
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, computed from the full text without a shuffle.

    Texts that are null or have no letters get ``UNDETERMINED`` and 0, as do all texts if the model has no
    languages. Ties are broken by language name, ascending. All rows are kept, including duplicates, and
    existing columns with either output name are replaced.
    """
    prediction = _predict_language(docs, model, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language ``identify_language`` detects with at least ``min_score``.

    A model with no languages gives no basis for rejecting a text, so only texts with no letters are then dropped.
    """
    if min_score <= 0 or not model.languages:
        return docs.filter(F.col(text_column).rlike(_LETTER))
    return docs.filter(
        _predict_language(docs, model, text_column)["score"] >= min_score
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})], "text")
        labels, scores = map(
            np.concatenate,
            zip(
                *(
                    broadcast_model.value.predict(batch["text"].to_pylist())
                    for batch in batches
                )
            ),
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["language", "score"]
        )

    return predict(utf8(text_column))


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and everything else to a space."""
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    letters = list(filter(str.isalpha, map(chr, range(len(table)))))
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table
