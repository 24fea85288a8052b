"""Parse raw request logs and text dumps into the typed download and upload tables.

Each parser is a single projection with no shuffle or Python UDF, so column pruning skips any field that is
not used downstream. A malformed header never fails the job or drops its row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.functions.headers import header_field, nested_field
from bucketlens.functions.numbers import object_size
from bucketlens.functions.row_text import is_formatted_row, parse_columns, split_row
from bucketlens.functions.times import epoch_seconds
from bucketlens.operators.projection import select_with_pushdown_barrier
from bucketlens.plans import views
from bucketlens.schemas import DOWNLOAD, PARTITION_COLUMNS, UPLOAD
from bucketlens.sources.extract import read_table

# Output column -> header name, for columns that are direct header lookups.
_DOWNLOAD_REQUEST_FIELDS = {
    "scheme": "X-Scheme",
    "host": "Host",
    "user_agent": "User-Agent",
    "x_forward_ip": "X-Forwarded-For",
    "x_from_cdn": "X-From-Cdn",
}
_DOWNLOAD_RESPONSE_FIELDS = {
    "content_type": "Content-Type",
    "file_type": "FileType",
    "key": "Key",
}
_UPLOAD_REQUEST_FIELDS = {
    "host": "Host",
    "user_agent": "User-Agent",
    "x_forward_for": "X-Forwarded-For",
    "x_real_ip": "X-Real-Ip",
}


def parse_downloads(
    raw_log: DataFrame, *, keep: Sequence[Column | str] = (), zone: str = "UTC"
) -> DataFrame:
    """Parse a raw log into the 16 download columns, followed by the raw columns or expressions in ``keep``.

    Missing strings default to ``''`` and a missing size or time to 0; a size or time that is present but
    unparseable becomes null. ``zone`` is the time zone used to interpret the logged timestamp.
    """
    request_header = F.col("reqheader")
    response_header = F.col("respheader")
    derived_columns = {
        "uid": token_uid(response_header),
        "datetime": F.col("timestamp"),
        "timestamp": epoch_seconds(F.col("timestamp"), zone),
        "fsize": object_size(response_header),
        **_extract_header_fields(request_header, _DOWNLOAD_REQUEST_FIELDS),
        **_extract_header_fields(response_header, _DOWNLOAD_RESPONSE_FIELDS),
    }
    return raw_log.select(*_order_columns(DOWNLOAD.names, derived_columns), *keep)


def parse_uploads(
    raw_log: DataFrame, *, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse a raw log into the 11 upload columns, followed by the raw columns or expressions in ``keep``."""
    derived_columns = {
        "uid": upload_uid(),
        "bucket": nested_field(F.col("respheader"), "rs-info", "bucket"),
        "key": nested_field(F.col("respheader"), "rs-info", "key"),
        **_extract_header_fields(F.col("reqheader"), _UPLOAD_REQUEST_FIELDS),
    }
    return raw_log.select(*_order_columns(UPLOAD.names, derived_columns), *keep)


def token_uid(header: Column) -> Column:
    """Extract the account ID from a header's ``Token`` object, defaulting to ``''``."""
    return nested_field(header, "Token", "uid")


def is_form_upload() -> Column:
    """Check whether a request is a form upload rather than part of a chunked upload."""
    return F.col("path").eqNullSafe("/")


def upload_uid() -> Column:
    """Extract the account ID from a raw upload request.

    Form uploads send their token in the body, so the account ID appears only in the response header. All
    other requests use the request header. There is no fallback from one header to the other.
    """
    return token_uid(
        F.when(is_form_upload(), F.col("respheader")).otherwise(F.col("reqheader"))
    )


def is_restorable() -> Column:
    """Check whether the dump line in ``value`` is exactly one serialized download row."""
    return is_formatted_row(F.col("value"), DOWNLOAD)


def restore_downloads(dump_lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines of a text dump into the 16 download columns."""
    values = split_row(F.col("value"), DOWNLOAD).alias("values")
    valid_rows = select_with_pushdown_barrier(dump_lines, values).filter(
        F.size("values") == len(DOWNLOAD)
    )
    return valid_rows.select(parse_columns(F.col("values"), DOWNLOAD))


def rejected_lines(dump_lines: DataFrame) -> DataFrame:
    """Return the malformed lines that ``restore_downloads`` drops, with their file names."""
    return dump_lines.filter(~is_restorable())


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse an extract's download log, keeping the ``date`` and ``hour`` partition columns."""
    return parse_downloads(
        read_table(spark, data_dir, "download_log"), keep=PARTITION_COLUMNS.names
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse an extract's upload log, keeping the ``date`` and ``hour`` partition columns."""
    return parse_uploads(
        read_table(spark, data_dir, "upload_log"), keep=PARTITION_COLUMNS.names
    )


def _extract_header_fields(header: Column, fields: dict[str, str]) -> dict[str, Column]:
    return {column: header_field(header, name) for column, name in fields.items()}


def _order_columns(
    names: list[str], derived_columns: dict[str, Column]
) -> list[Column | str]:
    return [
        derived_columns[name].alias(name) if name in derived_columns else name
        for name in names
    ]


def query_parse_download_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed download table and register it as a temp view."""
    return views.publish_view(
        parse_downloads(read_table(spark, data_dir, "download_log")), views.DOWNLOADS
    )


def query_parse_upload_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed upload table and register it as a temp view."""
    return views.publish_view(
        parse_uploads(read_table(spark, data_dir, "upload_log")), views.UPLOADS
    )
