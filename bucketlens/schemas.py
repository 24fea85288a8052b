"""Schemas of the tables that the library reads and publishes."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_LONG = LongType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


#: One logged HTTP request. Both header columns are JSON strings.
RECORD = _build_schema(
    timestamp=_TEXT,
    respcode=_LONG,
    resptime=_LONG,
    method=_TEXT,
    path=_TEXT,
    reqheader=_TEXT,
    respheader=_TEXT,
)

#: Archive partition columns. A record's partition may not match its event time.
PARTITION_COLUMNS = _build_schema(date=DateType(), hour=IntegerType())

RAW_LOG = StructType(RECORD.fields + PARTITION_COLUMNS.fields)

#: The parsed download table. Also defines the field order of rows in a text dump.
DOWNLOAD = _build_schema(
    uid=_TEXT,
    datetime=_TEXT,
    timestamp=_LONG,
    respcode=_LONG,
    resptime=_LONG,
    method=_TEXT,
    scheme=_TEXT,
    host=_TEXT,
    path=_TEXT,
    content_type=_TEXT,
    file_type=_TEXT,
    fsize=_LONG,
    key=_TEXT,
    user_agent=_TEXT,
    x_forward_ip=_TEXT,
    x_from_cdn=_TEXT,
)

#: The parsed upload table. Unlike in downloads, ``timestamp`` remains a string.
UPLOAD = _build_schema(
    timestamp=_TEXT,
    respcode=_LONG,
    resptime=_LONG,
    path=_TEXT,
    host=_TEXT,
    user_agent=_TEXT,
    x_forward_for=_TEXT,
    x_real_ip=_TEXT,
    uid=_TEXT,
    bucket=_TEXT,
    key=_TEXT,
)

DUMP_LINE = _build_schema(file_name=_TEXT, value=_TEXT)
BUCKET_DOMAIN = _build_schema(domain=_TEXT, bucket=_TEXT, uid=_TEXT)
IP_NETWORK = _build_schema(cidr=_TEXT, carrier=_TEXT, area=_TEXT)
