"""Format and parse text dump rows: ``Row(uid=u'17', timestamp=1708648226L, path=None, ...)``.

As with header extraction, escape sequences are not decoded on read, so only values that need no
escaping round-trip unchanged. Use Parquet to save a table losslessly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bucketlens.functions.numbers import to_long

_NULL = "None"
_TEXT = r"""u?+('(?:[^'\\]+|\\.)*+'|"(?:[^"\\]+|\\.)*+")"""
_INTEGER = r"(-?\d++)L?+"

# Escape backslashes first to avoid double-escaping the other sequences.
_ESCAPES = {"\\": r"\\", "'": r"\'", "\n": r"\n", "\r": r"\r"}


def format_row(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as one ``Row(...)`` line. Columns must be strings or integers."""
    formatted_fields = [
        F.concat(
            F.lit(f"{field.name}="), F.coalesce(_format_value(field), F.lit(_NULL))
        )
        for field in schema
    ]
    return F.concat(F.lit("Row("), F.concat_ws(", ", *formatted_fields), F.lit(")"))


def is_formatted_row(line: Column, schema: StructType) -> Column:
    """Check whether ``line`` is exactly one serialized row matching ``schema``."""
    return line.rlike(_line_pattern(schema))


def split_row(line: Column, schema: StructType) -> Column:
    """Split a line into an array of raw values with a single regex match. Malformed lines are left unsplit."""
    # A line cannot contain a newline, which makes it a safe delimiter.
    replacement = "\n".join(f"${group}" for group in range(1, len(schema) + 1))
    return F.split(F.regexp_replace(line, _line_pattern(schema), replacement), "\n")


def parse_columns(values: Column, schema: StructType) -> list[Column]:
    """Parse the array returned by ``split_row`` into typed columns matching ``schema``."""
    return [
        _parse_value(values[index], field).alias(field.name)
        for index, field in enumerate(schema)
    ]


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _line_pattern(schema: StructType) -> str:
    fields_pattern = ", ".join(
        f"{re.escape(field.name)}=(?:{_NULL}|{_TEXT if _is_text(field) else _INTEGER})"
        for field in schema
    )
    return rf"(?s)\ARow\({fields_pattern}\)\z"


def _format_value(field: StructField) -> Column:
    value = F.col(field.name)
    if not _is_text(field):
        return value.cast("string")
    for character, escape in _ESCAPES.items():
        value = F.replace(value, F.lit(character), F.lit(escape))
    return F.concat(F.lit("u'"), value, F.lit("'"))


def _parse_value(raw_value: Column, field: StructField) -> Column:
    if not _is_text(field):
        return to_long(raw_value)
    return F.when(raw_value != "", F.substring(raw_value, 2, F.length(raw_value) - 2))
