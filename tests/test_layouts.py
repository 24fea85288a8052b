"""Tests for the shuffle and write cost of converting extract tables to archives and dumps. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from bucketlens.jobs.archive import query_sql_over_one_source, query_sql_over_views
from bucketlens.sources.archive import append_to_archive, read_archive
from bucketlens.sources.extract import as_evolving_archive, read_table, table_path
from bucketlens.streaming.batches import replay_log, start_foreach_batch
from bucketlens.streaming.downloads import query_stream_error_alerts
from tests.awkward import make_dump_line, write_extract
from tests.costs import measured
from tests.logs import DAY, HOUR, START, multiset, download, collect_rows, upload

TIME_OFFSETS = [0, 5 * HOUR, DAY]
REPEATS = 36_000
ROW_COUNT = len(TIME_OFFSETS) * REPEATS


@pytest.fixture
def ordered_dir(tmp_path):
    """Write an extract with log rows ordered by hour and dump lines ordered by source file."""

    def repeat_rows(rows):
        return [row for row in rows for _ in range(REPEATS)]

    return write_extract(
        tmp_path,
        download_log=repeat_rows(
            download(offset, respcode=200 if offset else 503) for offset in TIME_OFFSETS
        ),
        upload_log=repeat_rows(upload(offset) for offset in TIME_OFFSETS),
        download_dump=repeat_rows(
            (f"saved/part-{offset}", make_dump_line()) for offset in TIME_OFFSETS
        ),
    )


@pytest.fixture(params=[("date", "hour"), ()], ids=["ordered_parts", "no_order"])
def spread_dir(spark, ordered_dir, tmp_path, request):
    """Repartition the logs in ``ordered_dir`` into many files, each containing rows from every hour."""
    for name in ("download_log", "upload_log"):
        df = (
            read_table(spark, ordered_dir, name)
            .repartition(32)
            .sortWithinPartitions(*request.param, F.rand(0))
        )
        df.write.parquet(table_path(f"{tmp_path}/spread", name))
    return f"{tmp_path}/spread"


def test_sql_over_one_source_does_not_shuffle_raw_rows(spark, ordered_dir):
    original_conf = spark.conf.getAll
    with measured(spark) as metrics:
        result = collect_rows(query_sql_over_one_source(spark, ordered_dir))
    assert result == multiset(
        ("parsed_req_io_log", "1", 503, REPEATS, 100.0),
        ("parsed_req_io_log", "1", 200, 2 * REPEATS, 100.0),
        ("parsed_up_log", "1", 200, ROW_COUNT, 100.0),
        ("parsedtslog", "x", 200, ROW_COUNT, 7.0),
    )
    assert metrics.shuffled < ROW_COUNT / 100
    assert spark.conf.getAll == original_conf


def test_unclustered_log_is_compacted_into_few_files(spark, ordered_dir, tmp_path):
    append_to_archive(
        read_table(spark, ordered_dir, "download_log").repartition(16),
        f"{tmp_path}/archive",
    )
    archive_df = read_archive(spark, f"{tmp_path}/archive")
    assert len(archive_df.inputFiles()) <= 2 * len(TIME_OFFSETS)
    assert collect_rows(archive_df.groupBy("hour").count()) == multiset(
        (0, 2 * REPEATS), (5, REPEATS)
    )


def test_replayed_alerts_do_not_shuffle_raw_rows(spark, ordered_dir):
    with measured(spark) as metrics:
        alerts = collect_rows(query_stream_error_alerts(spark, ordered_dir))
    assert alerts == multiset(
        *[("1", START - offset, REPEATS, REPEATS) for offset in (0, 600, 1_200)]
    )
    assert metrics.shuffled < ROW_COUNT / 100


def test_replay_emits_hours_in_order_regardless_of_storage_order(spark, tmp_path):
    data_dir = write_extract(
        tmp_path, upload_log=[upload(hour * HOUR) for hour in reversed(range(12))]
    )
    batches = []

    def record_batch(batch, df):
        batches.append(sorted(row.hour for row in df.collect()))

    start_foreach_batch(
        replay_log(spark, data_dir, "upload_log"),
        record_batch,
        f"{tmp_path}/output",
        None,
    ).awaitTermination()
    assert batches == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11]]


def test_sql_over_both_archives_writes_each_row_once_and_shuffles_only_aggregates(
    spark, ordered_dir
):
    with measured(spark) as metrics:
        result = collect_rows(query_sql_over_views(spark, ordered_dir))
    assert result == multiset(
        ("2024-02-26T00:0", REPEATS, REPEATS, 0, None),
        ("2024-02-26T05:0", REPEATS, REPEATS, REPEATS, 2_000.0),
        ("2024-02-27T00:0", REPEATS, REPEATS, REPEATS, 2_000.0),
    )
    assert metrics.shuffled < ROW_COUNT / 100 and metrics.written == 2 * ROW_COUNT


def test_sql_over_unclustered_logs_shuffles_only_aggregates(spark, spread_dir):
    with measured(spark) as metrics:
        result = collect_rows(query_sql_over_views(spark, spread_dir))
    assert result == multiset(
        ("2024-02-26T00:0", REPEATS, REPEATS, 0, None),
        ("2024-02-26T05:0", REPEATS, REPEATS, REPEATS, 2_000.0),
        ("2024-02-27T00:0", REPEATS, REPEATS, REPEATS, 2_000.0),
    )
    assert metrics.shuffled < ROW_COUNT / 100 and metrics.written == 2 * ROW_COUNT


def test_unclustered_log_replays_without_shuffle_or_extra_batches(
    spark, spread_dir, tmp_path
):
    batches = []

    def record_batch(batch, df):
        batches.append(collect_rows(df.groupBy("hour").count()))

    with measured(spark) as metrics:
        stream = replay_log(spark, spread_dir, "upload_log", 1)
    start_foreach_batch(
        stream, record_batch, f"{tmp_path}/output", None
    ).awaitTermination()
    assert metrics.shuffled < ROW_COUNT / 100
    assert batches == [multiset((hour, REPEATS)) for hour in (0, 5, 0)]


def test_unclustered_log_converts_to_evolving_archive_without_shuffle(
    spark, spread_dir
):
    with measured(spark) as metrics:
        root = as_evolving_archive(spark, spread_dir, "download_log")
    assert collect_rows(read_archive(spark, root).groupBy("hour").count()) == multiset(
        (0, 2 * REPEATS), (5, REPEATS)
    )
    assert metrics.shuffled < ROW_COUNT / 100 and metrics.written == ROW_COUNT
