"""Tests for streaming deduplication with restarts, replayed batches and hash collisions."""

from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from bucketlens.llm import exact_copies
from bucketlens.llm.exact_copies import (
    build_duplicate_groups,
    drop_exact_duplicates,
    read_verdicts,
    start_deduplication,
)
from bucketlens.llm.queries import EXACT_COPIES_SQL, query_exact_copies
from tests.comparison import assert_tables_equal
from tests.llm.corpora import (
    frame,
    make_edge_case_corpus,
    with_conflicting_columns,
    split_words,
)

MONDAY = [
    (5, "a b"),
    (4, "ab\t"),
    (6, "A b"),
    (7, None),
    (8, "a\u00a0b"),
    (9, "x" * 10**6 + "1"),
]
TUESDAY = [
    (1, "ab"),
    (10, " a\r\n\v\fb"),
    (11, ""),
    (None, "A b"),
    (2, "x" * 10**6 + "2"),
    *[(3, "é😀")] * 2,
]


def brute_force(documents):
    """Return a Counter of the expected ``(id, keep_id, group_size, kept)`` tuples, one per document."""
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    ranked_groups = [sorted(members) for members in groups.values()]
    return Counter(
        (row[2], group[0][2], len(group), rank == 0)
        for group in ranked_groups
        for rank, row in enumerate(group)
    )


def read_duplicate_groups(spark, output_dir):
    groups = build_duplicate_groups(read_verdicts(spark, output_dir))
    return Counter(
        map(tuple, groups.select("id", "keep_id", "group_size", "kept").collect())
    )


def test_state_survives_restart_and_batch_replay(spark, tmp_path):
    source = str(tmp_path / "in coming")
    output = str(tmp_path / "out")
    frame(spark, MONDAY).write.parquet(source)
    start_deduplication(spark, source, output).awaitTermination()
    frame(spark, TUESDAY).write.parquet(source, mode="append")
    stream = start_deduplication(spark, source, output)
    stream.awaitTermination()

    state = stream.lastProgress.stateOperators[0]
    assert (state.numRowsTotal, state.numRowsRemoved) == (7, 0)
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )

    for commit in (tmp_path / "out/checkpoint/commits").glob("*1*"):
        commit.unlink()
    start_deduplication(spark, source, output).awaitTermination()
    duplicates = (
        read_verdicts(spark, output)
        .filter("duplicate")
        .select("id", "first_id")
        .collect()
    )
    assert Counter(map(tuple, duplicates)) == Counter(
        [(5, 4), (1, 4), (10, 4), (11, 7), (None, 6), (3, 3)]
    )
    assert read_duplicate_groups(spark, output) == brute_force(MONDAY + TUESDAY)


def test_hash_collisions_do_not_merge_different_texts(
    spark, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(
        exact_copies,
        "text_digest",
        lambda text: (F.length(text) % 2).cast("string").cast("binary"),
    )
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    for documents in (MONDAY, TUESDAY):
        frame(spark, documents).coalesce(1).write.parquet(source, mode="append")
    start_deduplication(spark, source, output, bytes_per_batch=1).awaitTermination()
    assert read_verdicts(spark, output).select("batch").distinct().count() == 2
    assert read_duplicate_groups(spark, output) == brute_force(MONDAY + TUESDAY)


@pytest.mark.parametrize(
    "documents", [make_edge_case_corpus(), []], ids=["odd rows", "no rows"]
)
def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark, documents):
    docs = with_conflicting_columns(frame(spark, documents))
    deduplicated_docs = drop_exact_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    expected = [
        doc_id for doc_id, _, _, is_kept in brute_force(documents).elements() if is_kept
    ]
    assert sorted(row.doc_id for row in deduplicated_docs.collect()) == sorted(expected)


def test_query_matches_duckdb(spark, data_dir):
    expected = duckdb.read_parquet(f"{data_dir}/documents.parquet").query(
        "documents", EXACT_COPIES_SQL
    )
    assert_tables_equal(
        query_exact_copies(spark, data_dir).toArrow(), expected.to_arrow_table()
    )
