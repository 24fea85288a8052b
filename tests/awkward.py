"""A small extract with many edge cases. All rows, including the malformed ones, are synthetic.

Accounts, objects and clients have low cardinality, so keys match often. Gaps between requests fall on and
around every report threshold, one hot object gets a third of the traffic, and rows are late,
duplicated, null or truncated far more often than in a real log.
"""

from __future__ import annotations

import random
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from bucketlens.operators import components, hot_keys, overlap
from bucketlens.schemas import DOWNLOAD, PARTITION_COLUMNS, RECORD
from bucketlens.sources import archive
from bucketlens.sources.extract import TABLES, table_path
from tests.logs import DAY, HOUR, arrow_table, download, upload

GAP_SECONDS = [0, 0, 0, 1, 1, 59, 60, 299, 300, 301, 600, 601, 1800, 1801, 3600, 3601]
UIDS = ["1", 1, "10", "2", "é", "Z", None]
KEYS = [
    "a.bin",
    "A.bin",
    "/lead//deep/",
    "img/2024/02/x-1.jpg",
    'say "hi", }{',
    "it's\\",
    "\U0001f600",
    "～",
    None,
]
HOSTS = [
    "media.example",
    "MEDIA.example:8080",
    "cdn.example",
    "other.example",
    "gone.example",
    None,
]
CLIENTS = [
    *(
        "10.0.0.1",
        " 10.0.0.1 , 192.0.2.1",
        "10.0.1.7, 192.0.2.1,, 192.0.2.2 ,192.0.2.1",
        "010.000.001.007",
    ),
    *(
        "10.0.1.255",
        "10.64.0.1, 10.64.0.1",
        "10.0.0.256",
        "2001:db8::1",
        "unknown, 192.0.2.2",
        ",192.0.2.2",
        None,
    ),
]
USER_AGENTS = ["Viewer/1.0", " viewer/1.0 (x)", "Viewer\\/2/beta", "bare", "", None]
SIZES = [
    100_000,
    100_001,
    200_000,
    200_000,
    999_999,
    10**6,
    10**15 - 1,
    " +300000 ",
    -1,
    0,
    1.5,
    "n/a",
    10**20,
    None,
]
TIMES = [
    *("", "-", "2024-02-30T00:00:00Z", "2024-02-27T24:00:00Z", "2024-02-27 03:04:05"),
    *("1969-12-31T23:59:59Z", "0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"),
]
DOMAINS = [
    ("media.example", "media", "1"),
    ("cdn.example", "media", "1"),
    ("other.example", "other", "2"),
]
NETWORKS = [
    ("10.0.0.0/10", "wide", None),
    ("10.0.0.0/16", "town", "north"),
    ("10.0.1.0/24", "street", "north"),
    ("10.0.1.255/32", "house", "south"),
]

_EXTRA_COLUMNS = (
    StructType().add("node", "string").add("protocol", "string").add("queue_ms", "long")
)

#: Schemas of the extract tables, plus a log with extra columns.
EXTRACT_TABLES = TABLES | {
    "regional_log": StructType([*RECORD, *_EXTRA_COLUMNS, *PARTITION_COLUMNS])
}

#: Settings that make Spark plan a small input as it would a very large one.
HUGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def force_skew_handling(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the operator thresholds so that a few rows trigger skew handling."""
    monkeypatch.setattr(hot_keys, "MIN_SHARD_ROWS", 4)
    monkeypatch.setattr(archive, "MIN_FILE_ROWS", 4)
    monkeypatch.setattr(overlap, "TILE_SIDE", 3)
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 16)


def write_extract(output_dir: Path, **tables: list) -> str:
    """Write an extract with the given rows; omitted tables are written empty."""
    for name, schema in EXTRACT_TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def write_edge_case_extract(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    event_times = list(
        accumulate(rng.choices(GAP_SECONDS, k=330), initial=DAY + 20 * HOUR)
    )
    downloads = [
        _random_download(rng, event_time)
        for event_time in event_times
        for _ in range(rng.choice([1, 2, 6]))
    ]
    downloads += [
        download(2 * DAY - 30 + 3 * step, client="10.0.9.9") for step in range(25)
    ]
    downloads += [download(DAY, filed=event_times[0], resptime=21 * HOUR * 1_000)]
    uploads = [
        _random_upload(rng, event_time)
        for event_time in event_times
        for _ in range(rng.choice([0, 1, 4]))
    ]
    polls = [
        download(2 * DAY + 300 * step + step % 3 * 8, client="10.0.9.8")
        for step in range(-9, 9)
        if step != 4
    ]
    polls += [
        download(2 * DAY + 600 * step + step % 2, client="10.0.9.7")
        for step in range(-9, 9)
    ]
    return write_extract(
        output_dir,
        download_log=_corrupt_rows(rng, downloads) + polls,
        upload_log=_corrupt_rows(rng, uploads),
        download_dump=_random_dump(rng),
        bucket_domains=DOMAINS,
        ip_networks=NETWORKS,
        regional_log=[_with_extra_columns(row) for row in downloads],
    )


def make_dump_line(**overrides: str) -> str:
    """Build a dump line for a measured download, replacing the serialized field values named in ``overrides``."""
    defaults = {
        field.name: "7" if field.dataType.typeName() == "long" else "u'x'"
        for field in DOWNLOAD
    }
    measured_fields = {
        "datetime": "u'2024-02-23T00:00:00Z'",
        "method": "u'GET'",
        "respcode": "200",
        "fsize": "700000",
    }
    return (
        "Row("
        + ", ".join(
            f"{name}={value}"
            for name, value in (defaults | measured_fields | overrides).items()
        )
        + ")"
    )


def _random_download(rng: random.Random, event_time: int) -> dict:
    is_hot = rng.random() < 1 / 3
    range_start = rng.randrange(0, 100, 10)
    return download(
        event_time,
        filed=event_time + rng.choice([0] * 8 + [-HOUR, 5 * HOUR]),
        uid="1" if is_hot else rng.choice(UIDS),
        key="a.bin" if is_hot else rng.choice(KEYS),
        host="media.example" if is_hot else rng.choice(HOSTS),
        fsize=rng.choice([200_000] * 9 + [300_000] if is_hot else SIZES),
        client=rng.choice(CLIENTS),
        request={
            "User-Agent": rng.choice(USER_AGENTS[:1] if is_hot else USER_AGENTS),
            "X-From-Cdn": rng.choice([None, "edge", "edge", "Edge "]),
            "Referer": rng.choice(
                [
                    None,
                    "HTTPS://CDN.example:1/a",
                    "http://blog.test?x",
                    "http://",
                    "ftp://a",
                ]
            ),
        },
        response={
            "Content-Type": rng.choice(
                [None, "image/png", " Image/PNG ; q=1", "text\\/html"]
            ),
            "Content-Length": rng.choice(["5", 200_000, "0", "-1", "junk", None]),
            "Content-Range": f"bytes {range_start}-{range_start + rng.choice([-1, 0, 9, 10, 49, 99])}/100",
            "FileType": rng.choice([0] * 12 + [1, "x", None]),
        },
        respcode=rng.choice(
            [200] * 6 + [206] * 3 + [404, 404, 304, 399, 499, 500, 630]
        ),
        resptime=rng.choice([0, -7, 1, 20, 40, 200, 400, 999, 1_000, 2_000, 4_000_000]),
        method=rng.choice(["GET"] * 12 + ["HEAD", "get"]),
    )


def _with_extra_columns(row: dict) -> dict:
    """Simulate schema drift: one column is always null, one is set only early in the day, and one only later."""
    return row | {
        "node": None,
        "protocol": "" if row["hour"] < 9 else None,
        "queue_ms": row["hour"] // 5 or None,
    }


def _random_upload(rng: random.Random, event_time: int) -> dict:
    upload_id = f"u{event_time // (3 * HOUR)}"
    multipart_paths = [
        f"/begin/{upload_id}",
        f"/piece/{upload_id}/1",
        f"/piece/{upload_id}/01",
        f"/piece/{upload_id}/x",
    ]
    ip_index = rng.randrange(12)
    uid, address = rng.choice(
        [
            ("1", "10.0.0.1"),
            (f"c{ip_index + rng.randrange(2)}", f"10.1.0.{ip_index}"),
            (None, None),
        ]
    )
    return upload(
        event_time,
        filed=event_time + rng.choice([0] * 6 + [-HOUR, 30 * HOUR]),
        uid=uid or rng.choice(UIDS),
        address=address or rng.choice([None, "10.0.0.2", " 10.0.0.2"]),
        bucket=rng.choice(["media"] * 4 + ["other", None]),
        key=rng.choice(["a.bin"] * 4 + KEYS),
        fsize=SIZES[(event_time + ip_index) % len(SIZES)],
        request={
            "User-Agent": rng.choice(USER_AGENTS),
            **rng.choice([{}] * 6 + [{"Token": "t"}, {"Token": {"uid": 9}}]),
        },
        path=rng.choice(
            ["/"] * 6 + ["/?x=1", f"/complete/{upload_id}", *multipart_paths]
        ),
        respcode=rng.choice([200, 200, 200, 200, 204, 400, 401, 503, 630]),
        resptime=rng.choice([-1, 0, 5, 5, 70, 900]),
    )


def _corrupt_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    for row in rng.sample(rows, len(rows) // 8):
        header = rng.choice(["reqheader", "respheader"])
        text = row[header]
        row |= rng.choice(
            [
                {rng.choice(RECORD.names): None},
                {"timestamp": rng.choice(TIMES)},
                {header: text[: rng.randrange(len(text))]},
                {
                    header: rng.choice(
                        [
                            "{}",
                            "[]",
                            "null",
                            f" {text} ",
                            f"{text}{text}",
                            text.replace('":', '" : '),
                        ]
                    )
                },
            ]
        )
    redelivered = [
        row | {"hour": rng.choice([row["hour"], 23])}
        for row in rng.choices(rows, k=len(rows) // 8)
    ]
    return rows + redelivered


def _random_dump(rng: random.Random) -> list[tuple[str, str]]:
    file_paths = [
        "1-0223/part-00000",
        "1-0223/part-00000-retry",
        "1-0223/PART-00000",
        "a b+c%41=é/part-00000",
        "2/x",
    ]
    lines = [
        make_dump_line(
            uid=rng.choice(["u'1'", "'2'", 'u"3"', "u''", "None"]),
            resptime=rng.choice(["0", "-4L", "35", "None"]),
            fsize=rng.choice(["100000", "700000L", "9" * 20]),
            key=rng.choice(
                [
                    "u'a, fsize=1'",
                    "u'None'",
                    "u'it\\'s'",
                    'u"it\'s"',
                    "u'\\\\'",
                    "u'\\'",
                    "u' é '",
                ]
            ),
        )
        for _ in range(60)
    ]
    lines += [
        "",
        "  ",
        "\t",
        lines[0][:-1],
        lines[0] + lines[1],
        f" {lines[0]}",
        make_dump_line(respcode="'200'"),
    ]
    return [(rng.choice(file_paths), line) for line in lines + rng.choices(lines, k=60)]
