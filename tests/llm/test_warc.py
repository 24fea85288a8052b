"""Tests that WARC archives round-trip and can be read by an independent Zstandard decoder."""

import io
import struct
from collections import Counter
from hashlib import sha256
from operator import attrgetter

import duckdb
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from bucketlens.llm.queries import ARCHIVED_PAGES_SQL, query_archived_pages
from bucketlens.llm.seekable import SeekableReader
from bucketlens.llm.warc import (
    BundleConfig,
    describe_payloads,
    read_index,
    read_records,
    write_archive,
)
from tests.comparison import assert_tables_equal
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "page_id long, url string, html string"

# Synthetic test pages. Some attempt header or record injection.
FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (3, "http://a.example/3", "é" * 50),
    (2, "http://a.example/ü 2\r\nWARC-Type: revisit", "é" * 50),
    (None, None, "é" * 50),
    (4, "", "x" * 99),
    (5, "http://a.example/5", "x" * 99),
    (6, "http://a.example/6", None),
    (7, "http://a.example/7", ""),
    (8, "http://a.example/8", FORGED_RECORD * 3),
    (8, "http://a.example/8", FORGED_RECORD * 3),
    (9, "http://a.example/9", FORGED_RECORD * 3),
    (10, "http://a.example/10", "long " * 10**6),
    *(
        (page_id, f"http://b.example/{page_id}", f"<p>{page_id**40}</p>")
        for page_id in range(100, 160)
    ),
]
REVISITS = {3: 2, None: 2, 9: 8}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA).coalesce(2))
    config = BundleConfig(frame_bytes=2_000, bundle_bytes=2_000)
    write_archive(
        pages,
        str(archive_dir),
        fetched_at=F.timestamp_seconds(F.col("page_id") * 3_600),
        bundling=config,
    )
    return archive_dir


def test_round_trip(spark, archive):
    records = read_records(
        read_index(spark, str(archive)), str(archive), frames_per_task=2
    )
    payloads = [(page, (html or "").encode()) for page, _, html in PAGES]
    assert Counter(map(tuple, describe_payloads(records).collect())) == Counter(
        (
            page,
            len(body),
            sha256(body).hexdigest(),
            "revisit" if page in REVISITS else "response",
            REVISITS.get(page),
        )
        for page, body in payloads
    )


def test_reads_single_record_by_id(spark, archive):
    index = read_index(spark, str(archive))
    revisit = read_records(index.filter("page_id = 3"), str(archive)).first()
    [response] = read_records(
        index.filter(F.col("record_id") == revisit.original_id), str(archive)
    ).collect()
    assert (revisit.payload, response.payload) == (None, "é".encode() * 50)
    assert response.url == "http://a.example/%C3%BC%202%0D%0AWARC-Type:%20revisit"
    assert response.date == "1970-01-01T02:00:00Z"
    assert revisit.stated_digest == sha256(response.payload).hexdigest()


def test_bundles_follow_the_seekable_format(spark, archive):
    entries = read_index(spark, str(archive)).collect()
    bundles = {path.name: path.read_bytes() for path in (archive / "bundles").iterdir()}
    assert bundles.keys() == {entry.bundle for entry in entries}
    assert (
        len(bundles) > 3
        and max(entry.frame for entry in entries) > 0
        and max(entry.offset for entry in entries) > 0
    )
    for name, data in bundles.items():
        n_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        assert (flags, magic) == (0x80, 0x8F92EAB1)
        stream = io.BytesIO(data)
        sizes = [
            size
            for size, _, _ in struct.iter_unpack("<III", data[-9 - 12 * n_frames : -9])
        ]
        frames = [zstandard.decompress(stream.read(size)) for size in sizes]
        assert struct.unpack("<II", stream.read(8)) == (0x184D2A5E, 12 * n_frames + 9)
        bundle_entries = sorted(
            (entry for entry in entries if entry.bundle == name),
            key=attrgetter("frame", "offset"),
        )
        records = [
            frames[entry.frame][entry.offset :][: entry.length]
            for entry in bundle_entries
        ]
        assert all(
            f"WARC-Record-ID: <{e.record_id}>".encode() in record
            for e, record in zip(bundle_entries, records)
        )
        assert zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        ).read() == b"".join(records)


def test_corruption_is_detected_and_isolated_to_one_frame(spark, archive):
    name = read_index(spark, str(archive)).filter("frame = 1").first().bundle
    data = (archive / "bundles" / name).read_bytes()
    # Deliberately corrupt the first frame by zeroing eight bytes.
    reader = SeekableReader(pa.BufferReader(data[:40] + bytes(8) + data[48:]))
    assert reader.frame(1).startswith(b"WARC/1.1\r\n")
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(data[:-1]))


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        describe_payloads(
            read_records(write_archive(empty_df, str(tmp_path)), str(tmp_path))
        ).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_archive(empty_df, str(tmp_path))


def test_query_matches_duckdb(spark, data_dir):
    expected = duckdb.read_parquet(f"{data_dir}/pages.parquet").query(
        "pages", ARCHIVED_PAGES_SQL
    )
    assert_tables_equal(
        query_archived_pages(spark, data_dir).toArrow(), expected.to_arrow_table()
    )
