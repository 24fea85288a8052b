"""Helpers for building small test logs. All accounts, tokens, addresses and hosts are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bucketlens.plans.parsing import parse_downloads, parse_uploads
from bucketlens.schemas import BUCKET_DOMAIN, PARTITION_COLUMNS, RAW_LOG

#: 2024-02-26T00:00:00Z. The builders take times as offsets in seconds from this timestamp.
START = 1_708_905_600
HOUR, DAY = 3_600, 86_400


def download(
    offset: int = 0,
    *,
    filed: int | None = None,
    uid: object = "1",
    key: str | None = "a.bin",
    fsize: object = 200_000,
    client: str | None = "10.0.0.1",
    host: str | None = "media.example",
    request: dict | None = None,
    response: dict | None = None,
    **columns: object,
) -> dict:
    """Build a raw download record ``offset`` seconds after ``START``.

    Headers set to None are omitted, and ``columns`` overrides raw column values.
    """
    req_headers = {
        "Host": host,
        "User-Agent": "Viewer/1.0",
        "X-Forwarded-For": client,
        "X-Scheme": "https",
    }
    resp_headers = {
        "Content-Length": fsize,
        "FileType": 0,
        "Fsize": fsize,
        "Key": key,
        "Token": _make_token(uid),
    }
    return (
        _make_raw_record(
            offset,
            filed,
            "GET",
            f"/{key}",
            req_headers | (request or {}),
            resp_headers | (response or {}),
        )
        | columns
    )


def upload(
    offset: int = 0,
    *,
    filed: int | None = None,
    uid: object = "1",
    bucket: str | None = "media",
    key: str | None = "a.bin",
    fsize: object = None,
    address: str | None = "10.0.0.1",
    request: dict | None = None,
    response: dict | None = None,
    **columns: object,
) -> dict:
    """Build a raw form upload record ``offset`` seconds after ``START``.

    The request and response headers carry the same token.
    """
    req_headers = {
        "Host": "up.example",
        "Token": _make_token(uid),
        "User-Agent": "Sender/1.0",
        "X-Real-Ip": address,
    }
    resp_headers = {
        "Token": _make_token(uid),
        "rs-info": _drop_none_values({"bucket": bucket, "key": key, "fsize": fsize}),
    }
    return (
        _make_raw_record(
            offset,
            filed,
            "POST",
            "/",
            req_headers | (request or {}),
            resp_headers | (response or {}),
        )
        | columns
    )


def arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: StructType | str = RAW_LOG,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_downloads_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return parse_downloads(table(spark, rows), keep=PARTITION_COLUMNS.names)


def make_uploads_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return parse_uploads(table(spark, rows), keep=PARTITION_COLUMNS.names)


def make_domains_df(spark: SparkSession) -> DataFrame:
    return table(
        spark,
        [("media.example", "media", "1"), ("cdn.example", "media", "1")],
        BUCKET_DOMAIN,
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply ``column_fn`` to ``texts`` and return a mapping from each input to its result."""
    input_df = table(spark, [(text,) for text in texts], "text STRING")
    return dict(input_df.select("text", column_fn(F.col("text"))).collect())


def fail_on_read(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that raises an error when its rows are evaluated."""
    return df.where(F.raise_error("made-up failure").isNull())


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def _make_raw_record(
    offset: int,
    filed: int | None,
    method: str,
    path: str,
    request: dict,
    response: dict,
) -> dict:
    partition_time = datetime.fromtimestamp(
        START + (offset if filed is None else filed), UTC
    )
    return {
        "timestamp": f"{datetime.fromtimestamp(START + offset, UTC):%Y-%m-%dT%H:%M:%S}.000000Z",
        "respcode": 200,
        "resptime": 100,
        "method": method,
        "path": path,
        "reqheader": json.dumps(
            _drop_none_values(request), separators=(",", ":"), ensure_ascii=False
        ),
        "respheader": json.dumps(
            _drop_none_values(response), separators=(",", ":"), ensure_ascii=False
        ),
        "date": partition_time.date(),
        "hour": partition_time.hour,
    }


def _make_token(uid: object) -> dict | None:
    return None if uid is None else {"uid": uid, "utype": 4}


def _drop_none_values(mapping: dict) -> dict:
    return {name: value for name, value in mapping.items() if value is not None}
