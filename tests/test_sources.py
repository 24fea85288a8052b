"""Tests for archives, dumps, output tables and scratch storage."""

from datetime import date, datetime, time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from bucketlens.schemas import DUMP_LINE, RAW_LOG
from bucketlens.sources.archive import (
    append_to_archive,
    read_archive,
    get_full_hour_range,
)
from bucketlens.sources.dump import read_dump, write_dump
from bucketlens.sources.extract import as_archive, as_evolving_archive
from bucketlens.sources.hours import HourRange
from bucketlens.sources.outputs import overwrite_partitions, overwrite_table
from bucketlens.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tests.awkward import write_extract
from tests.logs import HOUR, multiset, download, fail_on_read, collect_rows, table


def make_stub_session(master, **settings):
    """Return a SparkSession stub configured independently of the shared test session."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def local_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


class TestHourRange:
    def test_defaults(self):
        midnight = datetime.combine(date.today(), time())
        assert HourRange.parse() == HourRange(midnight, midnight)
        assert HourRange.parse("2024-01-01", "05") == HourRange(
            datetime(2024, 1, 1, 5), datetime(2024, 1, 1, 5)
        )
        assert HourRange.parse("2024-01-01", 5, date(2024, 1, 2)).last == datetime(
            2024, 1, 2, 5
        )

    def test_end_hour_zero_is_not_treated_as_missing(self):
        assert HourRange.parse("2024-01-01", 5, "2024-01-02", 0).last == datetime(
            2024, 1, 2
        )

    def test_dates_include_leap_day(self):
        assert len(HourRange.parse("2024-02-28", 23, "2024-03-01", 0).dates()) == 3

    @pytest.mark.parametrize(
        "bounds",
        [
            ("2024-01-02", 0, "2024-01-01", 0),
            ("2024-01-01", 9, "2024-01-01", 3),
            ("2024-01-01", 0, "2024-01-01", 24),
            ("2024-01-01", -1),
            ("2024-01-01", 1.5),
            ("2023-02-29",),
            ("yesterday",),
        ],
    )
    def test_rejects_invalid_ranges(self, bounds):
        with pytest.raises(ValueError):
            HourRange.parse(*bounds)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Create an archive whose rows share one timestamp and store their partition's hour offset in `resptime`."""
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    hours = [5, 21, 22, 22, 23, 24, 30, 47, 48, 49, 50]
    append_to_archive(
        table(spark, [download(filed=hour * HOUR, resptime=hour) for hour in hours]),
        archive_dir,
    )
    return archive_dir


class TestArchive:
    def test_hour_partition_names_are_zero_padded(self, root):
        assert Path(root, "export-parquet/date=2024-02-26/hour=05").is_dir()

    def test_range_is_inclusive_and_filters_by_partition(self, spark, root):
        df = read_archive(
            spark, root, HourRange.parse("2024-02-26", 22, "2024-02-28", 1)
        )
        assert df.schema == RAW_LOG
        assert sorted(row.resptime for row in df.collect()) == [
            22,
            22,
            23,
            24,
            30,
            47,
            48,
            49,
        ]

    def test_partitions_outside_range_are_pruned(self, spark, tmp_path):
        append_to_archive(
            table(spark, [download(hour * HOUR) for hour in (1, 2, 25)]), str(tmp_path)
        )
        for path in tmp_path.glob("*/*/hour=01/*.parquet"):
            path.write_text("made-up damage that would fail any reader")
        assert (
            len(
                read_archive(
                    spark, str(tmp_path), HourRange.parse("2024-02-26", 2)
                ).collect()
            )
            == 1
        )

    def test_full_range_is_inferred_from_partitions(self, spark, root):
        assert get_full_hour_range(spark, root) == HourRange.parse(
            "2024-02-26", 5, "2024-02-28", 2
        )

    def test_union_of_adjacent_ranges_equals_full_archive(self, spark, root):
        early_df = read_archive(
            spark, root, HourRange.parse("2024-02-01", 0, "2024-02-27", 5)
        )
        late_df = read_archive(
            spark, root, HourRange.parse("2024-02-27", 6, "2024-03-31", 0)
        )
        assert collect_rows(early_df) + collect_rows(late_df) == collect_rows(
            read_archive(spark, root)
        )

    def test_missing_hours_are_empty_but_missing_archive_raises(self, spark, root):
        assert (
            read_archive(spark, root, HourRange.parse("2024-02-26", 6)).collect() == []
        )
        with pytest.raises(FileNotFoundError):
            read_archive(spark, f"{root}/elsewhere")

    def test_skewed_partition_is_written_by_multiple_tasks(
        self, spark, tmp_path, as_if_huge
    ):
        log_df = table(
            spark, [download()] * 400 + [download(HOUR), download(HOUR + 1)]
        ).repartition(8)
        append_to_archive(log_df, str(tmp_path))
        assert [
            len(list(tmp_path.glob(f"*/*/hour={hour}/*.parquet")))
            for hour in ("00", "01")
        ] == [3, 1]
        assert collect_rows(read_archive(spark, str(tmp_path))) == collect_rows(log_df)

    def test_inferred_schema_includes_extra_columns(self, spark, tmp_path):
        append_to_archive(
            table(spark, [download()]).selectExpr("*", "'east' AS region"),
            str(tmp_path),
        )
        assert read_archive(spark, str(tmp_path), schema=None).first().region == "east"

    def test_schema_is_merged_only_from_files_in_range(self, spark, tmp_path):
        rows = [
            download(0, protocol=""),
            download(HOUR),
            download(2 * HOUR, queue_ms=3),
        ]
        root = as_evolving_archive(
            spark, write_extract(tmp_path, regional_log=rows), "regional_log"
        )

        def read_extra_columns(start_hour, end_hour):
            hours = HourRange.parse("2024-02-26", start_hour, hour_to=end_hour)
            return read_archive(spark, root, hours, schema=None).drop(*RAW_LOG.names)

        assert [read_extra_columns(hour, hour).columns for hour in range(4)] == [
            ["node", "protocol"],
            ["node"],
            ["node", "queue_ms"],
            [],
        ]
        assert collect_rows(read_extra_columns(0, 2)) == multiset(
            (None, "", None), (None, None, None), (None, None, 3)
        )

    def test_archive_is_rebuilt_when_extract_changes(self, spark, tmp_path):
        data_dir = write_extract(tmp_path, download_log=[download()])
        assert as_archive(spark, data_dir, "download_log") == as_archive(
            spark, data_dir, "download_log"
        )
        write_extract(tmp_path, download_log=[download(), download(HOUR)])
        assert (
            read_archive(spark, as_archive(spark, data_dir, "download_log")).count()
            == 2
        )


class TestDump:
    LINES = [
        ("a/part-00000", "one"),
        ("a/part-00000", "one"),
        ("a/part-00000-retry", ""),
        ("a/part-00001", " two "),
        ("b c+%41=é/part-00000", "三"),
        ("b/PART-00000", "four"),
    ]

    def test_round_trip_preserves_lines(self, spark, tmp_path):
        root = tmp_path / "saved dump"
        write_dump(table(spark, self.LINES, DUMP_LINE), str(root))
        assert (root / "a/part-00000").read_text() == "one\none\n"
        assert collect_rows(read_dump(spark, str(root))) == multiset(*self.LINES)

        first_parts_df = read_dump(spark, f"file://{root}/", "*/part-00000*")
        assert collect_rows(first_parts_df, "value") == multiset(
            ("one",), ("one",), ("",), ("三",)
        )
        assert len(first_parts_df.inputFiles()) == 3
        assert read_dump(spark, str(root), "*/nothing*").collect() == []

    def test_large_file_written_by_multiple_tasks_is_merged(
        self, spark, tmp_path, configure
    ):
        configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
        lines_df = spark.range(0, 50_001, 1, 4).selectExpr(
            "'a/big' AS file_name", "string(id) AS value"
        )
        write_dump(lines_df, f"{tmp_path}/dump")
        assert sorted((tmp_path / "dump").rglob("*")) == [
            tmp_path / "dump/a",
            tmp_path / "dump/a/big",
        ]
        assert sorted(
            map(int, (tmp_path / "dump/a/big").read_text().splitlines())
        ) == list(range(50_001))
        counts = [
            read_dump(spark, f"{tmp_path}/dump", pattern).count()
            for pattern in ("*", "*/*", "*/*/*")
        ]
        assert counts == [0, 50_001, 0]

    @pytest.mark.parametrize("name", ["../outside", "/absolute", "a/../../b", "a/"])
    def test_file_names_must_be_relative_paths_within_root(self, spark, tmp_path, name):
        with pytest.raises(ValueError, match="relative path"):
            write_dump(table(spark, [(name, "x")], DUMP_LINE), f"{tmp_path}/dump")


class TestOutputs:
    @pytest.fixture
    def output_dir(self, spark, tmp_path):
        overwrite_table(self.rows(spark, (1, "a"), (2, "b")), str(tmp_path), "part")
        return str(tmp_path)

    @staticmethod
    def rows(spark, *rows):
        return table(spark, rows, "amount INT, part STRING")

    def test_only_written_partitions_are_replaced(self, spark, output_dir):
        stored_df = overwrite_partitions(
            self.rows(spark, (10, "a"), (3, "c")), output_dir, "part"
        )
        assert (
            collect_rows(stored_df)
            == collect_rows(spark.read.parquet(output_dir))
            == multiset((10, "a"), (2, "b"), (3, "c"))
        )

    def test_in_place_overwrite_backs_up_previous_data(self, spark, output_dir):
        overwrite_table(
            spark.read.parquet(output_dir).filter("part = 'b'"), output_dir, "part"
        )
        assert collect_rows(spark.read.parquet(output_dir)) == multiset((2, "b"))
        (backup_dir,) = Path(output_dir, "_replaced").iterdir()
        assert collect_rows(spark.read.parquet(str(backup_dir))) == multiset(
            (1, "a"), (2, "b")
        )

    def test_overwrite_preserves_unrelated_files(self, spark, output_dir):
        Path(output_dir, "notes.txt").write_text("mine")
        overwrite_table(self.rows(spark, (3, "c")), output_dir, "part")
        assert Path(output_dir, "notes.txt").read_text() == "mine"

    def test_failed_write_leaves_table_unchanged(self, spark, output_dir):
        with pytest.raises(Exception, match="made-up failure"):
            overwrite_table(
                fail_on_read(spark.read.parquet(output_dir)), output_dir, "part"
            )
        assert collect_rows(spark.read.parquet(output_dir)) == multiset(
            (1, "a"), (2, "b")
        )

    def test_empty_input_produces_empty_table(self, spark, output_dir):
        assert overwrite_table(self.rows(spark), output_dir, "part").collect() == []


class TestScratch:
    def test_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(self, spark):
        outer_df = materialize(spark.range(3))
        with scratch_scope(spark):
            scoped_files = local_files(materialize(spark.range(3)))
            assert all(path.exists() for path in scoped_files)
        assert not any(path.exists() for path in scoped_files)
        assert outer_df.count() == 3
        assert all(
            path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            for path in local_files(outer_df)
        )

    def test_cluster_requires_checkpoint_dir(self):
        assert (
            get_checkpoint_dir(
                make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///x"})
            )
            == "hdfs:///x"
        )
        assert get_checkpoint_dir(make_stub_session("local[2]"))
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(make_stub_session("yarn"))
