"""Streaming tests that restart queries for each new input and replay batches to simulate crash recovery."""

from pathlib import Path

import pytest

from bucketlens.sources.archive import append_to_archive, stream_archive
from bucketlens.streaming import changes
from bucketlens.streaming.batches import read_result, replay_log, start_foreach_batch
from bucketlens.streaming.downloads import start_download_throughput, start_error_alerts
from bucketlens.streaming.fresh_reads import start_fresh_reads
from bucketlens.streaming.uploads import (
    read_parsed_uploads,
    start_deduplication,
    start_parsing,
    start_sessions,
)
from tests.awkward import write_extract
from tests.costs import measured
from tests.logs import (
    DAY,
    HOUR,
    START,
    multiset,
    make_domains_df,
    download,
    collect_rows,
    table,
    upload,
)


class StreamingEnvironment:
    """Test harness managing the source archives and output directory of one streaming job."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.output_dir = f"{base_dir}/output"

    def deliver(self, *rows, log="log"):
        append_to_archive(table(self.spark, rows), f"{self.folder}/{log}")

    def stream(self, log="log"):
        return stream_archive(self.spark, f"{self.folder}/{log}")

    def catch_up(self, start_query):
        start_query(self.stream(), self.output_dir).awaitTermination()

    def crash_before_last_commit(self):
        """Delete the latest commit marker to simulate a crash after the write, so the batch is replayed on restart."""
        commits_dir = Path(self.output_dir, "checkpoint", "commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    def result(self, *columns):
        return collect_rows(read_result(self.spark, self.output_dir), *columns)


@pytest.fixture
def site(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return StreamingEnvironment(spark, tmp_path)


def test_replay_log_emits_multiple_batches_in_archive_order(spark, tmp_path):
    data_dir = write_extract(
        tmp_path, upload_log=[upload(n * 14 * HOUR, resptime=n) for n in range(6)]
    )
    batches = []

    def record_batch(batch_id, batch_df):
        batches.append(sorted(row.resptime for row in batch_df.collect()))

    start_foreach_batch(
        replay_log(spark, data_dir, "upload_log"),
        record_batch,
        f"{tmp_path}/output",
        None,
    ).awaitTermination()
    assert batches == [[0, 1], [2, 3], [4, 5]]


def test_throughput_counts_late_rows_exactly_once(site):
    site.deliver(download(0), download(3 * DAY), download(0, method="HEAD"))
    site.catch_up(start_download_throughput)
    site.deliver(download(1, resptime=50, filed=9 * DAY))
    site.catch_up(start_download_throughput)
    site.crash_before_last_commit()
    site.catch_up(start_download_throughput)
    assert site.result() == multiset(
        ("2024-02-26T00:0", 6e3, 2, 3e3), ("2024-02-29T00:0", 2e3, 1, 2e3)
    )


def test_running_stream_picks_up_new_files(site):
    site.deliver(download(0))
    query = start_download_throughput(
        site.stream(), site.output_dir, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        site.deliver(download(1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert site.result("count") == multiset((2,))


def test_alerts_are_raised_updated_and_retracted(site):
    site.deliver(*[download(DAY, respcode=503)] * 3)
    site.catch_up(start_error_alerts)
    windows = [START + DAY - 1_200, START + DAY - 600, START + DAY]
    assert site.result("window_start", "requests", "server_errors") == multiset(
        *[(start, 3, 3) for start in windows]
    )

    site.deliver(
        *[download(DAY + 600, filed=3 * DAY)] * 57, download(DAY + 1_799, filed=3 * DAY)
    )
    site.catch_up(start_error_alerts)
    site.crash_before_last_commit()
    site.catch_up(start_error_alerts)
    assert site.result("window_start", "requests") == multiset(
        (windows[0], 3), (windows[1], 60)
    )


def test_parsed_uploads_appear_exactly_once(site):
    site.deliver(upload(0), upload(0))
    site.catch_up(start_parsing)
    site.deliver(upload(DAY, timestamp=None, respheader=None))
    site.catch_up(start_parsing)
    site.crash_before_last_commit()
    site.catch_up(start_parsing)
    assert collect_rows(
        read_parsed_uploads(site.spark, site.output_dir), "uid"
    ) == multiset(("1",), ("1",), ("",))
    assert Path(site.output_dir, "result", "date=2024-02-27").is_dir()


def test_deduplicates_arbitrarily_late_rows_across_restarts(site):
    site.deliver(upload(0), upload(0), upload(0, timestamp=None))
    site.catch_up(start_deduplication)
    site.deliver(
        *[
            upload(0, filed=400 * DAY, **overrides)
            for overrides in ({}, {"timestamp": None}, {"timestamp": ""})
        ]
    )
    site.catch_up(start_deduplication)
    site.crash_before_last_commit()
    site.catch_up(start_deduplication)
    assert site.result("timestamp") == multiset(
        ("2024-02-26T00:00:00.000000Z",), (None,), ("",)
    )


def test_late_row_merges_two_sessions_across_midnight(site):
    site.deliver(
        upload(0),
        upload(DAY - 600),
        upload(DAY + 600, respcode=400),
        upload(DAY + 1_201),
    )
    site.catch_up(start_sessions)
    assert site.result().total() == 4
    site.deliver(upload(DAY, filed=5 * DAY, respcode=None))
    site.catch_up(start_sessions)
    site.crash_before_last_commit()
    site.catch_up(start_sessions)
    assert site.result("start_time", "end_time", "requests", "failures") == multiset(
        (START, START, 1, 0),
        (START + DAY - 600, START + DAY + 600, 3, 1),
        (START + DAY + 1_201, START + DAY + 1_201, 1, 0),
    )


@pytest.mark.parametrize("order", [("log", "uploads"), ("uploads", "log")])
def test_fresh_reads_match_regardless_of_arrival_order(site, order):
    def start_query(download_log, output_dir):
        return start_fresh_reads(
            download_log,
            site.stream("uploads"),
            make_domains_df(site.spark),
            output_dir,
        )

    upload_offset = DAY - 100
    rows_by_log = {
        "log": [
            download(upload_offset + delay, host="CDN.example:80")
            for delay in (-1, 200, 200, 600, 601)
        ],
        "uploads": [
            upload(upload_offset),
            upload(upload_offset),
            upload(upload_offset, key="unread"),
        ],
    }
    site.deliver(log=order[1])
    for log in order:
        site.deliver(*rows_by_log[log], log=log)
        site.catch_up(start_query)
    site.crash_before_last_commit()
    site.catch_up(start_query)
    assert site.result("key", "upload_time", "downloads", "first_read") == multiset(
        ("a.bin", START + upload_offset, 3, START + upload_offset + 200)
    )


def match_fresh_reads(site, downloads=(), uploads=()):
    site.deliver(*downloads)
    site.deliver(*uploads, log="uploads")
    start_fresh_reads(
        site.stream(),
        site.stream("uploads"),
        make_domains_df(site.spark),
        site.output_dir,
    ).awaitTermination()


def test_fresh_reads_neither_copy_stored_rows_nor_shuffle_other_days(site, configure):
    def process_day(day):
        # The last request simulates a clock reset to the Unix epoch.
        offsets = [*range(day * DAY, day * DAY + 1_000), -START]
        match_fresh_reads(
            site,
            [download(offset, key=str(offset), filed=day * DAY) for offset in offsets],
            [upload(0, key="0")],
        )

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    process_day(2)
    with measured(site.spark) as metrics:
        process_day(4)
    # Each new row is written to the archive, the parsed batch and the timeline.
    assert metrics.written < 3_100
    assert metrics.shuffled < 4_800
    assert metrics.read < 9_500


def test_fresh_reads_skip_invalid_rows_and_count_duplicate_downloads(site, as_if_huge):
    # The malformed requests are synthetic test data.
    invalid_fields = [
        {"key": None},
        {"key": ""},
        {"timestamp": None},
        {"timestamp": ""},
        {"respheader": None},
        {"respcode": None},
    ]
    invalid_downloads = [
        download(700, **overrides)
        for overrides in [*invalid_fields, {"host": None}, {"host": "unlisted.example"}]
    ]
    invalid_uploads = [
        upload(650, **overrides) for overrides in [*invalid_fields, {"bucket": None}]
    ]
    match_fresh_reads(site, invalid_downloads, invalid_uploads)
    assert site.result() == multiset()
    match_fresh_reads(
        site,
        [download(700)] * 9 + invalid_downloads,
        [upload(599), upload(-START - 1, filed=0), *invalid_uploads],
    )
    match_fresh_reads(
        site,
        [download(700)] * 9 + [download(-START, filed=0), *invalid_downloads],
        [upload(599)] * 2,
    )
    assert site.result("upload_time", "downloads", "first_read") == multiset(
        (START + 599, 18, START + 700), (-1, 1, 0)
    )


def test_fresh_reads_match_across_batches_and_compactions(site, monkeypatch):
    monkeypatch.setattr(changes, "COMPACT_AFTER", range(2, 2))
    match_fresh_reads(site, [download(1_199)], [upload(599), upload(1_199)])
    match_fresh_reads(
        site,
        [download(offset) for offset in (1_200, 1_799, 1_800, 2_400)],
        [upload(1_800)],
    )
    site.crash_before_last_commit()
    match_fresh_reads(site)
    match_fresh_reads(site, [download(600, filed=DAY)], [upload(1_200, filed=DAY)])
    expected = [(599, 2, 600), (1_199, 3, 1_199), (1_200, 3, 1_200), (1_800, 2, 1_800)]
    assert site.result("upload_time", "downloads", "first_read") == multiset(
        *[
            (START + upload_offset, downloads, START + read_offset)
            for upload_offset, downloads, read_offset in expected
        ]
    )


@pytest.mark.parametrize("job", ["alerts", "deduplication", "sessions", "fresh reads"])
def test_late_row_shuffle_and_writes_are_bounded_on_high_volume_day(site, job):
    def start_query():
        if job == "fresh reads":
            return start_fresh_reads(
                site.stream(),
                site.stream("uploads"),
                make_domains_df(site.spark),
                site.output_dir,
            )
        if job == "alerts":
            return start_error_alerts(site.stream(), site.output_dir, min_errors=0)
        return (start_sessions if job == "sessions" else start_deduplication)(
            site.stream("uploads"), site.output_dir
        )

    def append_events(offsets, **overrides):
        site.deliver(
            *[
                download(offset, uid=offset, key=str(offset), **overrides)
                for offset in offsets
            ]
        )
        site.deliver(
            *[
                upload(offset, uid=offset, key=str(offset), **overrides)
                for offset in offsets
            ],
            log="uploads",
        )

    append_events(range(2_000))
    start_query().awaitTermination()
    append_events([1_000], filed=2 * DAY)
    with measured(site.spark) as metrics:
        start_query().awaitTermination()
    assert 0 < metrics.shuffled < 50 and metrics.written < 20


def test_stream_does_not_modify_shared_session_config(site):
    site.deliver(download())
    original_conf = site.spark.conf.getAll
    stream_df = stream_archive(site.spark, f"{site.folder}/log", state_partitions=1)
    assert stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "1"
    assert site.spark.conf.getAll == original_conf


def test_compaction_preserves_latest_rows_and_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "COMPACT_AFTER", range(2, 2))
    schema = "name STRING, amount INT, withdrawn BOOLEAN"
    log = changes.ChangeLog(spark, str(tmp_path)).create_if_missing(schema, ["name"])
    first = [(name, 1, False) for name in "abc"]
    second = [("a", 2, False), ("b", None, True)]
    third = [("c", 3, False)]
    for batch_id, rows in [(1, first), (2, second), (1, first), (3, third)]:
        log.add(batch_id, table(spark, rows, schema))
    assert collect_rows(log.read()) == multiset(("a", 2), ("c", 3))
    assert all("from-00000002" in path for path in log.read().inputFiles())


def test_split_at_separates_current_and_previous_batches_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "COMPACT_AFTER", range(2, 2))
    log = changes.ChangeLog(spark, str(tmp_path)).create_if_missing("number INT")
    for batch_id in (1, 2, 2, 3):
        log.add(batch_id, table(spark, [(batch_id,)], "number INT"))
        previous_df, batch_df = log.split_at(batch_id)
        assert collect_rows(previous_df) == multiset(
            *[(number,) for number in range(1, batch_id)]
        )
        assert collect_rows(batch_df) == multiset((batch_id,))
