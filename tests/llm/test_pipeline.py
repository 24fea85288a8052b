"""Tests that each corpus pipeline stage passes its output on to the next."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from bucketlens.sources.scratch import materialize
from tests.llm.corpora import apply_random_edits, random_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def ids_after_each_stage(spark, rows):
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    stage_id_counts = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        first_pieces = docs.filter("piece = 0") if "piece" in docs.columns else docs
        stage_id_counts.append(
            Counter(row.doc_id for row in first_pieces.select("doc_id").collect())
        )
    return stage_id_counts


def test_drops_invalid_and_duplicate_documents_and_keeps_clean_ones(spark):
    rng = random.Random(5)
    clean_docs = {doc_id: random_text(rng, 200) for doc_id in range(40)} | {
        None: random_text(rng, 30_000)
    }
    dirty_docs = {50: None, 51: "", 52: "12 34 !"}
    dirty_docs |= {
        60: clean_docs[0],
        61: clean_docs[1].replace(" ", ""),
        70: apply_random_edits(rng, clean_docs[2], 1),
    }
    rows = [
        (
            doc_id,
            text,
            rng.choice(["en", None]),
            rng.choice(["web", "web", "books", None]),
            None,
        )
        for doc_id, text in (clean_docs | dirty_docs).items()
    ]
    identified, exact_deduped, fuzzy_deduped, mixed, packed = ids_after_each_stage(
        spark, rows + rows[3:4]
    )
    assert identified == Counter([*clean_docs, 3, 60, 61, 70])
    assert exact_deduped == Counter([*clean_docs, 70])
    assert fuzzy_deduped == Counter(list(clean_docs))
    assert mixed.keys() < fuzzy_deduped.keys() and max(mixed.values()) > 1
    assert packed == mixed


@pytest.mark.parametrize("rows", [[], [(None,) * 5]], ids=["no rows", "only nulls"])
def test_empty_or_all_null_input_yields_no_rows(spark, rows):
    assert ids_after_each_stage(spark, rows) == [{}] * 5


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = spark.createDataFrame(
        [(1, "word", None, "web", 4), (2, "42", None, "web", 2)], SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.identify_languages(spark, docs, "unused").collect()
    ] == [1]


def test_run_fills_sequences_without_gaps(spark, data_root):
    sequence_lengths = Counter()
    for row in (
        corpus_pipeline.run(spark, f"{data_root}/sf0.001").orderBy("offset").collect()
    ):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2_048
