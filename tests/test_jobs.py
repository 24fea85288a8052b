"""End-to-end batch job tests, from input files to views and tables, including reruns. Invalid rows are synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bucketlens.jobs.archive import (
    download_throughput,
    load_hour_range,
    sql_over_views,
    upload_table,
)
from bucketlens.jobs.billing import account_peak_bandwidth, write_daily_usage
from bucketlens.jobs.cleaning import deduplicate_archive, quarantine_downloads
from bucketlens.jobs.exports import export_parsed_log, export_row_text
from bucketlens.jobs.incremental import (
    loaded_dates,
    merge_throughput,
    upsert_object_catalog,
)
from bucketlens.jobs.replay import replay_throughput, restore_dump
from bucketlens.jobs.storage import bucket_storage_usage
from bucketlens.plans.parsing import restore_downloads
from bucketlens.plans.throughput import SpeedFilter
from bucketlens.reports.clients.activity import client_sessions
from bucketlens.reports.traffic.service import peak_concurrency
from bucketlens.schemas import DOWNLOAD, DUMP_LINE, RAW_LOG
from bucketlens.sources.archive import append_to_archive, read_archive
from bucketlens.sources.hours import HourRange
from tests.awkward import make_dump_line
from tests.costs import measured
from tests.logs import (
    DAY,
    HOUR,
    START,
    multiset,
    download,
    make_downloads_df,
    collect_rows,
    table,
    upload,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 2, day) for day in (26, 27, 28))
WHOLE_WEEK = HourRange.parse(MONDAY, 0, "2024-03-03", 23)

DOWNLOADS = [
    download(0, resptime=100, fsize=200_000),
    download(599, resptime=50, fsize=150_000, respcode=206, filed=DAY),
    download(600, resptime=2, fsize=100_001),
    download(DAY, resptime=-400, fsize=400_000),
    download(660, fsize=100_000),
    download(660, fsize=None),
    download(660, method="HEAD"),
    download(660, method="get"),
    download(660, respcode=204),
    download(660, respcode=None),
    download(660, resptime=0),
    download(660, resptime=None),
    download(660, timestamp=None),
]
TOTALS = multiset(
    ("2024-02-26T00:0", 5_000.0, 2, 2_500.0),
    ("2024-02-26T00:1", 50_000.5, 1, 50_000.5),
    ("2024-02-27T00:0", -1_000.0, 1, -1_000.0),
)


@pytest.fixture
def archive(spark, tmp_path):
    """Return a function that appends rows to a named archive and returns its root path."""

    def append_rows(rows, name="archive"):
        append_to_archive(table(spark, rows), f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return append_rows


@pytest.fixture
def output_dir(tmp_path):
    return f"{tmp_path}/output"


def list_visible_entries(directory):
    return sorted(path.name for path in Path(directory).glob("[!_.]*"))


class TestArchiveJobs:
    def test_throughput_returns_totals_and_registers_views(self, spark, archive):
        totals = download_throughput(spark, archive(DOWNLOADS), WHOLE_WEEK)
        assert collect_rows(totals) == TOTALS
        assert (
            spark.table("log").count()
            == spark.table("parsed_req_io_log").count()
            == len(DOWNLOADS)
        )
        assert spark.table("parsed_req_io_log").columns == DOWNLOAD.names
        assert spark.table("result_timespeed").dtypes == [
            ("datetime", "string"),
            ("speed", "float"),
        ]
        assert collect_rows(spark.table("result_timespeed"), "speed") == multiset(
            (2e3,), (3e3,), (50_000.5,), (-1e3,)
        )
        assert collect_rows(spark.table("result_speedsum")) == collect_rows(
            totals, "datetime", "speed"
        )
        assert collect_rows(spark.table("result_timecount")) == collect_rows(
            totals, "datetime", "count"
        )

    def test_grain_and_filter_are_configurable(self, spark, archive):
        speed_filter = SpeedFilter(statuses=(200,), larger_than=150_000)
        totals = download_throughput(
            spark,
            archive(DOWNLOADS),
            WHOLE_WEEK,
            grain="day",
            speed_filter=speed_filter,
        )
        assert collect_rows(totals, "datetime", "speed") == multiset(
            ("2024-02-26", 2_000.0), ("2024-02-27", -1_000.0)
        )

    def test_speeds_are_summed_before_casting_to_float(self, spark, archive):
        rows = [
            download(resptime=1, fsize=2**24 + 1),
            download(resptime=-1, fsize=2**24),
        ]
        assert download_throughput(spark, archive(rows), WHOLE_WEEK).first().speed == 1

    def test_subsequent_load_replaces_log_view(self, spark, archive):
        load_hour_range(spark, archive(DOWNLOADS), "2024-02-27")
        assert spark.table("log").count() == 2
        upload_table(spark, archive([upload()], "uploads"), WHOLE_WEEK)
        assert collect_rows(spark.table("log"), "method") == multiset(("POST",))
        assert collect_rows(spark.table("parsed_up_log"), "uid", "bucket") == multiset(
            ("1", "media")
        )

    def test_sql_can_join_upload_and_download_views(self, spark, archive):
        sql = (
            "SELECT count(*) FROM parsed_up_log JOIN parsed_req_io_log USING (uid, key)"
        )
        result = sql_over_views(
            spark, sql, archive(DOWNLOADS), archive([upload()], "uploads"), WHOLE_WEEK
        )
        assert result.first()[0] == spark.table("log").count() == len(DOWNLOADS)


class TestSavingAndReplaying:
    def test_reexport_overwrites_only_matching_date_partition(self, spark, output_dir):
        export_parsed_log(make_downloads_df(spark, DOWNLOADS), output_dir)
        assert collect_rows(spark.read.parquet(output_dir)) == collect_rows(
            make_downloads_df(spark, DOWNLOADS).drop("hour")
        )
        manifest = export_parsed_log(
            make_downloads_df(spark, [download(DAY, uid=None, fsize="junk")]),
            output_dir,
        )
        assert collect_rows(
            manifest, "date", "uid", "row_count", "fsize_sum"
        ) == multiset((MONDAY, "1", 11, 1_800_001), (TUESDAY, "", 1, 0))
        assert list_visible_entries(output_dir) == [
            "date=2024-02-26",
            "date=2024-02-27",
        ]
        assert spark.read.parquet(output_dir).count() == 12

    def test_reports_run_on_exported_log(self, spark, output_dir):
        downloads = make_downloads_df(spark, [*DOWNLOADS, download(DAY + 23 * HOUR)])
        export_parsed_log(downloads, output_dir)
        assert collect_rows(
            peak_concurrency(spark.read.parquet(output_dir))
        ) == collect_rows(peak_concurrency(downloads))

    def test_sessionizes_restored_rows_with_null_user_agent(self, spark):
        lines = [
            ("a/b", make_dump_line(user_agent="None", timestamp=str(ts)))
            for ts in (1_799, 1_800)
        ]
        sessions = client_sessions(restore_downloads(table(spark, lines, DUMP_LINE)))
        assert collect_rows(sessions, "user_agent", "requests") == multiset(("", 2))

    def test_replaying_text_export_reproduces_totals(self, spark, output_dir):
        for _ in range(2):
            assert export_row_text(
                make_downloads_df(spark, DOWNLOADS), output_dir
            ).count() == len(DOWNLOADS)
        assert list_visible_entries(output_dir) == [
            "date=2024-02-26",
            "date=2024-02-27",
        ]
        assert {
            spark.read.text(output_dir + glob).count() for glob in ("", "/*/part-*")
        } == {len(DOWNLOADS)}
        assert collect_rows(replay_throughput(spark, output_dir)) == TOTALS
        assert spark.table("parsedtslog").count() == len(DOWNLOADS)
        assert (
            restore_dump(spark, output_dir, "date=2024-02-27/*").downloads.count() == 2
        )

    def test_rejects_are_saved_and_cached_rows_survive_source_deletion(
        self, spark, tmp_path, output_dir
    ):
        dump_dir = tmp_path / "dump" / "1-0223"
        dump_dir.mkdir(parents=True)
        (dump_dir / "part-00000").write_text(f"{make_dump_line()}\r\nRow(cut off\n")
        totals = replay_throughput(spark, str(dump_dir.parent), rejects_dir=output_dir)
        assert collect_rows(spark.table("rejected_lines")) == multiset(
            ("1-0223/part-00000", "Row(cut off")
        )
        assert totals.first().speed == 100_000

        shutil.rmtree(dump_dir)
        assert (
            spark.table("parsedtslog").count()
            == spark.table("result_timecount").first()["count"]
            == 1
        )
        assert spark.read.parquet(output_dir).count() == 1


class TestDumpOfManySmallFiles:
    FILES = 600

    @pytest.fixture
    def root(self, tmp_path):
        # The malformed lines are synthetic.
        lines = [
            make_dump_line(),
            make_dump_line(),
            make_dump_line(uid="None"),
            make_dump_line(uid="u''"),
            "",
            "Row(cut off",
        ]
        for account in range(self.FILES):
            account_dir = tmp_path / f"{account}-0223"
            account_dir.mkdir()
            (account_dir / "part-00000").write_text("\n".join(lines))
        (account_dir / "part-00001").touch()
        return tmp_path

    def test_small_files_are_packed_into_few_tasks(self, spark, root, configure):
        configure("spark.sql.files.maxPartitionBytes", "16m")
        original_conf = spark.conf.getAll
        with measured(spark) as metrics:
            result = sql_over_views(
                spark,
                "SELECT uid, count(*) FROM parsedtslog GROUP BY uid",
                dump_root=str(root),
            )
            assert collect_rows(result) == multiset(
                ("x", 2 * self.FILES), (None, self.FILES), ("", self.FILES)
            )
        assert metrics.tasks < spark.sparkContext.defaultParallelism + 20
        assert collect_rows(spark.table("rejected_lines"), "value") == {
            ("",): self.FILES,
            ("Row(cut off",): self.FILES,
        }
        assert spark.conf.getAll == original_conf

    def test_large_file_is_still_split_across_partitions(self, spark, root, configure):
        configure("spark.sql.files.maxPartitionBytes", "1m")
        line = f"{make_dump_line()}\n"
        (root / "0-0223" / "part-00001").write_text(line * (2**22 // len(line)))
        rows_per_partition = collect_rows(
            restore_dump(spark, str(root)).downloads.select(F.spark_partition_id())
        )
        assert max(rows_per_partition.values()) <= 2**20 / len(line) + 1


class TestIncrementalTables:
    def test_merges_late_rows_and_loads_each_date_once(
        self, spark, archive, output_dir
    ):
        root = archive(DOWNLOADS)
        assert merge_throughput(spark, root, [MONDAY], output_dir).count() == 2
        merged = merge_throughput(
            spark, root, [MONDAY, TUESDAY, TUESDAY, WEDNESDAY], output_dir
        )
        assert (
            collect_rows(merged, "datetime", "speed_sum", "requests", "mean_speed")
            == TOTALS
        )
        assert merged.orderBy("datetime").first()[-2:] == (MONDAY, TUESDAY)
        assert loaded_dates(spark, output_dir) == [MONDAY, TUESDAY]

        archive([download(2 * DAY)])
        assert merge_throughput(spark, root, [WEDNESDAY], output_dir).count() == 4

    @pytest.mark.parametrize("dates", [[MONDAY, TUESDAY], [TUESDAY, MONDAY, TUESDAY]])
    def test_late_arriving_upload_does_not_overwrite_latest_writer(
        self, spark, archive, output_dir, dates
    ):
        root = archive(
            [
                upload(50, uid="later"),
                upload(10, uid="sooner", filed=DAY),
                upload(90, respcode=401),
            ]
        )
        for day in dates:
            catalog = upsert_object_catalog(spark, root, [day], output_dir)
        assert collect_rows(catalog) == multiset(
            ("media", "a.bin", START + 10, START + 50, "later", "10.0.0.1")
        )

    def test_multi_date_upsert_writes_catalog_once(self, spark, archive, output_dir):
        root = archive(
            [
                upload(day * DAY, key=f"{day}-{index}")
                for day in range(7)
                for index in range(10)
            ]
        )
        with measured(spark) as metrics:
            upsert_object_catalog(spark, root, WHOLE_WEEK.dates(), output_dir)
        assert (
            metrics.written
            == 2 * spark.read.parquet(f"{output_dir}/table").count()
            == 140
        )


class TestCleaning:
    def test_deduplication_keeps_record_in_earliest_partition(
        self, spark, archive, output_dir
    ):
        rows = [
            download(filed=DAY + HOUR),
            download(filed=9 * HOUR),
            download(path=None),
            download(path=""),
        ]
        root = archive(rows)
        deduplicated_df = deduplicate_archive(read_archive(spark, root), output_dir)
        assert collect_rows(
            deduplicated_df, "path", "date", "hour", "copies"
        ) == multiset(
            ("/a.bin", MONDAY, 9, 2), (None, MONDAY, 0, 1), ("", MONDAY, 0, 1)
        )
        expected_rows = collect_rows(deduplicated_df, *RAW_LOG.names)
        rerun_df = deduplicate_archive(
            read_archive(spark, output_dir, WHOLE_WEEK), output_dir
        )
        assert collect_rows(rerun_df, *RAW_LOG.names) == expected_rows
        assert list_visible_entries(output_dir) == ["export-parquet"]
        assert (
            collect_rows(
                spark.read.parquet(f"{output_dir}/export-parquet"), *RAW_LOG.names
            )
            == expected_rows
        )

        with pytest.raises(ValueError, match="delivered archive"):
            deduplicate_archive(read_archive(spark, root), root)
        assert collect_rows(read_archive(spark, root)) == collect_rows(
            table(spark, rows)
        )

    def test_every_row_is_either_clean_or_quarantined_with_all_reasons(
        self, spark, output_dir
    ):
        invalid_row = download(timestamp="junk", fsize=-1, resptime=0, reqheader=" {}")
        log = table(
            spark,
            [download(fsize=None), invalid_row, invalid_row, download(respheader=None)],
        )
        validated = quarantine_downloads(log, output_dir)
        assert collect_rows(validated.clean) + collect_rows(
            validated.quarantined.drop("reasons")
        ) == collect_rows(log)
        assert collect_rows(validated.quarantined, "reasons") == {
            ("bad_time,bad_size,bad_duration,bad_header",): 2,
            ("bad_header",): 1,
        }

    def test_rejects_input_missing_required_column(self, spark, output_dir):
        with pytest.raises(ValueError, match="lacks method"):
            quarantine_downloads(table(spark, DOWNLOADS).drop("method"), output_dir)
        assert not Path(output_dir).exists()


class TestBilling:
    def test_redeliveries_and_reruns_are_not_double_billed(self, spark, output_dir):
        downloads = [
            download(),
            download(filed=DAY),
            download(1, request={"X-From-Cdn": "edge"}, fsize=7),
        ]
        downloads += [
            download(2, respcode=404),
            download(3, uid=None),
            download(response={"X-Request-Id": "b"}),
        ]
        uploads = [upload(DAY), upload(DAY, filed=2 * DAY), upload(DAY + 1, key=None)]
        write_daily_usage(
            table(spark, [download(2 * DAY), download()]),
            table(spark, uploads),
            output_dir,
        )
        usage = write_daily_usage(
            table(spark, downloads), table(spark, uploads), output_dir
        )
        assert collect_rows(usage) == multiset(
            ("1", MONDAY, 4, 3, 400_000, 7, 0, 0), ("1", TUESDAY, 0, 0, 0, 0, 2, 1)
        )
        assert collect_rows(
            spark.read.parquet(output_dir), *usage.columns
        ) == collect_rows(usage)

    def test_only_totals_that_overflow_int64_are_null(self, spark, output_dir):
        rows = [
            download(0),
            download(1, fsize=2**63 - 1),
            download(HOUR, fsize=7),
            download(uid="2", fsize=5),
        ]
        assert collect_rows(account_peak_bandwidth(table(spark, rows))) == multiset(
            ("1", None, None, START, 7), ("2", 5, 5, START, 0)
        )
        usage = write_daily_usage(table(spark, rows), table(spark, []), output_dir)
        assert collect_rows(
            usage, "served_requests", "direct_bytes", "cdn_bytes"
        ) == multiset((3, None, 0), (1, 5, 0))

    def test_storage_usage_tracks_overwrites_and_forward_fills_idle_days(self, spark):
        def make_upload(offset, size, **overrides):
            return upload(offset, fsize=size, **overrides)

        rows = [
            make_upload(-5, 900, filed=0),
            make_upload(0, 8),
            make_upload(0, 4),
            make_upload(DAY // 2, 100),
            make_upload(DAY * 3 // 4, 20),
        ]
        rows += [
            make_upload(9, "junk"),
            make_upload(9, -1),
            make_upload(2 * DAY, 0),
            make_upload(3 * DAY, 7, filed=0),
        ]
        rows += [
            make_upload(2 * DAY + DAY // 2, 10**18 - 1, key=str(index), bucket="vast")
            for index in range(10)
        ]
        assert collect_rows(bucket_storage_usage(table(spark, rows))) == multiset(
            ("media", MONDAY, 20, 100, 34.0),
            ("media", TUESDAY, 20, 20, 20.0),
            ("media", WEDNESDAY, 0, 0, 0.0),
            ("vast", WEDNESDAY, None, None, 5e18),
        )

    def test_percentile_includes_idle_slots(self, spark):
        """Two hours span 24 slots, so the 95th percentile is the second-highest slot total."""
        rows = [
            download(offset, fsize=size)
            for offset, size in [(300, 5), (599, 4), (900, 9), (HOUR, 2)]
        ]
        rows += [download(600, uid="once", fsize=8), download(600, uid="free", fsize=0)]
        rows += [download(2 * HOUR, filed=HOUR, uid="outside")]
        assert collect_rows(account_peak_bandwidth(table(spark, rows))) == multiset(
            ("1", 20, 9, START + 300, 9),
            ("once", 8, 8, START + 600, 0),
            ("free", 0, 0, START, 0),
        )
