"""Tests for language identification against a reference naive Bayes implementation and on held-out documents."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bucketlens.llm import language
from bucketlens.llm.language import (
    CharacterNgrams,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from bucketlens.llm.queries import query_languages, read_documents
from tests.comparison import executed_plan
from tests.llm.corpora import frame, with_conflicting_columns

# Synthetic training sentences.
LABELLED = [
    ("the cat and the dog with the hat", "en"),
    ("the cat and the dog with the hat", "en"),
    ("Der Hund und die Katze, schön!", "de"),
    ("собака и кошка", "ru"),
    ("ignored without a label", None),
    ("123 456", "xx"),
    (None, "yy"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(LABELLED, "text string, lang string")
    )


def extract_ngrams(text):
    padded = (
        " "
        + " ".join("".join(c.lower() if c.isalpha() else " " for c in text).split())
        + " "
    )
    return [
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    ]


@pytest.mark.parametrize("text", ["d", "Hat 7, 8 und", "о", "zq"])
def test_posteriors_match_reference_naive_bayes(model, text):
    log_scores = {}
    for lang in ("de", "en", "ru"):
        training_texts = [sample for sample, label in LABELLED if label == lang]
        counts = Counter(
            ngram for sample in training_texts for ngram in extract_ngrams(sample)
        )
        total = counts.total() + 0.1 * 2**18
        log_scores[lang] = math.log(len(training_texts)) + sum(
            math.log((counts[ngram] + 0.1) / total) for ngram in extract_ngrams(text)
        )
    expected_lang = max(log_scores, key=log_scores.get)
    log_scores["any other"] = len(extract_ngrams(text)) * math.log(2**-18)
    labels, scores = model.predict([b"other text", text.encode(), b"", b"more"])
    assert labels[1] == expected_lang
    assert scores[1] == pytest.approx(
        1
        / sum(
            math.exp(value - log_scores[expected_lang]) for value in log_scores.values()
        ),
        1e-4,
    )


def test_handles_edge_case_rows(spark, model):
    long_text = "the hat " * 10_000 + "die Katze " * 40_000
    documents = [
        (1, None),
        (2, ""),
        (3, "12 ½ ?! 😀"),
        (None, "КОШКА"),
        (5, long_text),
        (6, "the"),
        (6, "the"),
    ]
    docs = with_conflicting_columns(frame(spark, documents))
    result = identify_language(docs, model)
    assert model.languages == ("de", "en", "ru")
    assert [row.lang_pred for row in result.collect()] == [
        "und",
        "und",
        "und",
        "ru",
        "de",
        "en",
        "en",
    ]
    assert [row.score > 0.9 for row in result.collect()] == [False] * 3 + [True] * 4
    assert executed_plan(result).count("predict(") == 1
    assert filter_by_language_score(docs, model).collect() == docs.collect()[3:]


def test_tie_breaks_alphabetically_with_low_confidence(spark):
    model = train_language_model(
        spark.createDataFrame(
            [("same", "b"), ("same", "a")], "text string, lang string"
        )
    )
    docs = frame(spark, [(1, "same")])
    assert identify_language(docs, model).select("lang_pred", "score").collect() == [
        ("a", pytest.approx(0.5))
    ]
    assert filter_by_language_score(docs, model).count() == 0


def test_handles_empty_input(spark, model):
    empty_docs = frame(spark, []).withColumn("lang", F.lit("en"))
    assert identify_language(empty_docs, model).count() == 0
    assert (
        identify_language(frame(spark, [(1, "text")]), train_language_model(empty_docs))
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 3 * 4 * CharacterNgrams().unused)
    with pytest.raises(ValueError, match="more than 2 values"):
        train_language_model(
            spark.createDataFrame(LABELLED, "text string, lang string")
        )


def test_held_out_accuracy(spark, data_dir):
    rows = (
        query_languages(spark, data_dir)
        .join(read_documents(spark, data_dir), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert 150 < len(rows) < 250
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.95


def test_filter_drops_only_unknown_languages(spark, data_dir):
    docs = read_documents(spark, data_dir)
    # Synthetic texts: one in an unseen script and one of random letters.
    unknown_language_docs = frame(
        spark,
        [
            (-1, "собака и кошка гуляют во дворе"),
            (-2, "zqxjkv wpfgqz xkcdqj vvzjqx kqzxwj"),
        ],
    )
    filtered_docs = filter_by_language_score(
        docs.select("doc_id", "text").union(unknown_language_docs),
        train_language_model(docs),
    )
    assert sorted(row.doc_id for row in filtered_docs.collect()) == list(
        range(docs.count())
    )
