"""Test log parsing and the row text serialization format. Malformed lines and tokens are synthetic."""

from bucketlens.functions.row_text import format_row
from bucketlens.plans.parsing import (
    parse_downloads,
    parse_uploads,
    rejected_lines,
    restore_downloads,
)
from bucketlens.schemas import DOWNLOAD, DUMP_LINE, RECORD, UPLOAD
from tests.awkward import make_dump_line
from tests.logs import START, multiset, download, collect_rows, table, upload

NULL_RECORD = dict.fromkeys(RECORD.names)
TIME = "2024-02-26T00:00:00.000000Z"


def dump(spark, *lines):
    return table(spark, [("folder/file", line) for line in lines], DUMP_LINE)


def test_parses_download_columns(spark):
    raw_record = download(
        client="10.0.0.1, 192.0.2.1",
        request={"X-From-Cdn": "edge"},
        response={"Content-Type": "a/b"},
    )
    parsed_df = parse_downloads(table(spark, [raw_record]))
    assert parsed_df.schema.simpleString() == DOWNLOAD.simpleString()
    assert parsed_df.first() == (
        *(
            "1",
            TIME,
            START,
            200,
            100,
            "GET",
            "https",
            "media.example",
            "/a.bin",
            "a/b",
            "0",
            200_000,
        ),
        *("a.bin", "Viewer/1.0", "10.0.0.1, 192.0.2.1", "edge"),
    )


def test_parses_upload_columns(spark):
    raw_record = upload(
        request={"X-Forwarded-For": "10.0.0.1, 192.0.2.1"}, response={"key": "outside"}
    )
    parsed_df = parse_uploads(table(spark, [raw_record]))
    assert parsed_df.schema.simpleString() == UPLOAD.simpleString()
    assert parsed_df.first() == (
        *(
            TIME,
            200,
            100,
            "/",
            "up.example",
            "Sender/1.0",
            "10.0.0.1, 192.0.2.1",
            "10.0.0.1",
        ),
        *("1", "media", "a.bin"),
    )


def test_applies_defaults_to_all_null_row(spark):
    null_df = table(spark, [download() | NULL_RECORD])
    assert parse_downloads(null_df).first() == (
        "",
        None,
        0,
        None,
        None,
        None,
        "",
        "",
        None,
        "",
        "",
        0,
        *[""] * 4,
    )
    assert parse_uploads(null_df).first() == (None, None, None, None, *[""] * 7)


def test_selects_token_by_path_without_fallback(spark):
    paths = ["/", "/piece/x/0", "/?x=1", None]
    rows = [
        upload(uid="asked", response={"Token": {"uid": "answered"}}, path=path)
        for path in paths
    ]
    rows += [
        upload(response={"Token": None}),
        upload(request={"Token": None}, path="/begin/x"),
    ]
    assert collect_rows(parse_uploads(table(spark, rows)), "path", "uid") == multiset(
        ("/", "answered"),
        ("/piece/x/0", "asked"),
        ("/?x=1", "asked"),
        (None, "asked"),
        ("/", ""),
        ("/begin/x", ""),
    )


def test_restores_string_fields(spark):
    cases = {
        'u"it\'s.bin"': "it's.bin",
        r"u'caf\xe9.bin'": r"caf\xe9.bin",
        r"u'a\'b\\'": r"a\'b\\",
        "'a, fsize=1'": "a, fsize=1",
        "u'None'": "None",
        "u'$1  '": "$1  ",
        "u''": "",
        "None": None,
    }
    restored_df = restore_downloads(
        dump(spark, *[make_dump_line(key=literal) for literal in cases])
    )
    assert collect_rows(restored_df, "key") == multiset(
        *[(value,) for value in cases.values()]
    )


def test_restores_numeric_fields(spark):
    cases = {"200000L": 200_000, "-5": -5, "None": None, "9223372036854775808L": None}
    restored_df = restore_downloads(
        dump(spark, *[make_dump_line(fsize=literal) for literal in cases])
    )
    assert collect_rows(restored_df, "fsize") == multiset(
        *[(value,) for value in cases.values()]
    )


def test_rejects_malformed_lines_without_partial_parsing(spark):
    valid_line = make_dump_line()
    malformed_lines = [
        "",
        " ",
        valid_line[:-1],
        valid_line + " ",
        valid_line + valid_line,
        valid_line.replace(", host", ",host"),
        valid_line.lower(),
    ]
    malformed_lines += [
        make_dump_line(fsize="1.5"),
        make_dump_line(fsize="NoneL"),
        make_dump_line(key="7"),
        make_dump_line(key="u'a'b'"),
    ]
    lines_df = dump(spark, valid_line, *malformed_lines)
    assert restore_downloads(lines_df).count() == 1
    assert collect_rows(rejected_lines(lines_df)) == multiset(
        *[("folder/file", line) for line in malformed_lines]
    )


def test_round_trip_preserves_values_that_need_no_escaping(spark):
    rows = [
        download(key="照片, fsize=1)"),
        download(path='/say "hi"', resptime=-3),
        download() | NULL_RECORD,
    ]
    parsed_df = parse_downloads(table(spark, rows))
    assert collect_rows(
        restore_downloads(parsed_df.select(format_row(DOWNLOAD).alias("value")))
    ) == collect_rows(parsed_df)


def test_format_row_escapes_special_characters(spark):
    parsed_df = parse_downloads(table(spark, [download(path="a\\b'c\nd\re")]))
    restored_df = restore_downloads(
        parsed_df.select(format_row(DOWNLOAD).alias("value"))
    )
    assert restored_df.first().path == r"a\\b\'c\nd\re"
