"""Tests for the command-line interface."""

import shlex

import pytest

from bucketlens import cli
from bucketlens.sources.archive import append_to_archive
from bucketlens.streaming.batches import read_result
from tests.awkward import make_dump_line
from tests.logs import (
    HOUR,
    multiset,
    make_domains_df,
    download,
    collect_rows,
    table,
    upload,
)

DAY_OPTIONS = "--date-from 2024-02-26 --hour-to 23"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    append_to_archive(
        table(
            spark, [download(0), download(HOUR, fsize=500), download(HOUR, resptime=0)]
        ),
        archive_dir,
    )
    return archive_dir


def run(spark, command_line):
    cli.run(spark, cli.build_parser().parse_args(shlex.split(command_line)))


def test_job_prints_result(spark, root, capsys):
    run(
        spark,
        f"download-throughput --root {root} {DAY_OPTIONS} --grain day --larger-than 0",
    )
    assert "|2024-02-26|2005.0|2    |1002.5    |" in capsys.readouterr().out


def test_report_loads_input_tables_and_saves_result(spark, root, tmp_path):
    make_domains_df(spark).write.parquet(f"{tmp_path}/domains")
    input_options = f"--download-root {root} {DAY_OPTIONS} --domains {tmp_path}/domains"
    run(spark, f"bucket-availability {input_options} --save-to {tmp_path}/result")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/result"), "bucket", "requests"
    ) == multiset(("media", 3))


def test_job_with_two_outputs_saves_both(spark, root, tmp_path):
    output_options = f"--output-dir {tmp_path}/tables --save-to {tmp_path}/result"
    run(
        spark,
        f"quarantine-downloads --download-root {root} {DAY_OPTIONS} {output_options}",
    )
    assert [
        spark.read.parquet(f"{tmp_path}/result/{name}").count()
        for name in ("clean", "quarantined")
    ] == [2, 1]


def test_sql_over_single_archive_reads_extra_columns(spark, tmp_path, capsys):
    append_to_archive(
        table(spark, [upload()]).selectExpr("*", "'io-07' AS node"), str(tmp_path)
    )
    sql = "SELECT node, bucket FROM log JOIN parsed_up_log USING (timestamp)"
    run(
        spark,
        f"sql-over-views --upload-root {tmp_path} {DAY_OPTIONS} --all-columns --sql '{sql}'",
    )
    assert "|io-07|media |" in capsys.readouterr().out


def test_sql_over_dump_drops_stale_views(spark, root, tmp_path, capsys):
    run(
        spark,
        f"sql-over-views --download-root {root} {DAY_OPTIONS} --sql 'SELECT count(*) AS n FROM log'",
    )
    assert "|3  |" in capsys.readouterr().out
    (tmp_path / "saved.txt").write_text(make_dump_line())
    sql = (
        "SELECT fsize, (SELECT sum(count) FROM result_timecount) AS n FROM parsedtslog"
    )
    run(spark, f"sql-over-views --dump-root {tmp_path} --pattern *.txt --sql '{sql}'")
    assert "|700000|1  |" in capsys.readouterr().out
    assert not spark.catalog.tableExists("log")


def test_stream_processes_available_data_and_stops(spark, root, tmp_path):
    run(
        spark,
        f"start-download-throughput --download-root {root} --output-dir {tmp_path}",
    )
    assert read_result(spark, str(tmp_path)).count() == 1


def test_reversed_range_exits_with_error_message(spark, root):
    with pytest.raises(SystemExit, match="before it starts"):
        cli.main(f"load-log --root {root} --hour-from 9 --hour-to 3".split())


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for command in cli.BATCH_COMMANDS + cli.STREAM_COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command.__name__.replace("_", "-"), "--help"])
    assert "--download-root" in capsys.readouterr().out
