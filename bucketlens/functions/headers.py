"""Field extraction from logged JSON headers.

Logged headers can be truncated, contain duplicate keys or move fields into nested objects. A JSON parser
returns null in these cases, which would silently empty a report, so fields are extracted with regexes.
Each pattern starts with the literal key, letting the regex engine skip ahead to it, and never
backtracks, so very long headers are matched in linear time without growing the stack.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum nesting depth handled by the regex alone. Deeper objects fall back to brace counting.
_MAX_PATTERN_DEPTH = 4

# An atomic group is equivalent to a possessive quantifier, but Java runs its character loop faster.
_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_BARE_VALUE = r"(?:[-+]?\d[\d.eE+-]*+|true|false|null)"
_SCALAR = rf'"?+((?<="){_STRING_BODY}(?=")|(?<!"){_BARE_VALUE}(?=\s*+[,}}]))'
_STRING_OR_TRUNCATED = rf'"{_STRING_BODY}(?:"|\\?\z)'

_MAX_STRING_LENGTH = 2**31 - 1
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def header_field(header: Column, key: str) -> Column:
    """Extract the first complete scalar for ``key`` (case-sensitive, at any depth), or ``''`` if there is none.

    Strings are unquoted but not unescaped. Numbers, ``true``, ``false`` and ``null`` are returned as
    text. Arrays, objects and truncated values are skipped.
    """
    return _extract_first_member(header, key, _SCALAR)


def header_object(header: Column, key: str) -> Column:
    """Extract the first object for ``key`` as text, or ``''``. A truncated object runs to the end of the header."""
    text = _extract_first_member(
        header, key, f"({_object_pattern(_MAX_PATTERN_DEPTH)})"
    )
    inner_brace_count = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("{"))) - 1
    )
    return F.when(inner_brace_count <= _MAX_PATTERN_DEPTH, text).otherwise(
        _extract_leading_object(text)
    )


def nested_field(header: Column, object_key: str, key: str) -> Column:
    """Extract the scalar for ``key`` from the object at ``object_key``, ignoring fields outside that object."""
    return header_field(header_object(header, object_key), key)


def member_names(header: Column) -> Column:
    """Return the distinct, decoded top-level keys, or null if the header is not a single valid JSON object."""
    # The parser stops at the closing bracket, so append a sentinel element to detect trailing text. The
    # sentinel is a hash of the header, so the header's contents cannot spoof it.
    sentinel = F.xxhash64(header).cast("string")
    wrapped_json = F.concat(
        F.lit("["), header, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON)
    is_single_object = F.get(parsed, 1)["seal"] == sentinel
    return F.when(is_single_object, F.array_distinct(F.map_keys(F.get(parsed, 0))))


def _extract_first_member(header: Column, key: str, value_pattern: str) -> Column:
    quoted_key = re.escape(f'"{key}"')
    pattern = rf"(?s){quoted_key}(?<!\\{quoted_key})\s*+:\s*+{value_pattern}"
    return F.coalesce(F.regexp_extract(header, pattern, 1), F.lit(""))


def _extract_leading_object(text: Column) -> Column:
    """Extract the leading object regardless of nesting depth, or all of ``text`` if the object is truncated."""
    segment_pattern = rf'(?s)\G(?:[^{{}}"]+|"{_STRING_BODY}")*+[{{}}]'

    def make_state(depth: Column, length: Column) -> Column:
        return F.struct(depth.alias("depth"), length.alias("length"))

    def update_state(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + F.when(segment.endswith("{"), 1).otherwise(-1)
        return F.when(acc["depth"] == 0, acc).otherwise(
            make_state(depth, acc["length"] + F.length(segment))
        )

    def get_length(acc: Column) -> Column:
        return F.when(acc["depth"] == 0, acc["length"]).otherwise(_MAX_STRING_LENGTH)

    segments = F.regexp_extract_all(
        F.substring(text, 2, _MAX_STRING_LENGTH), F.lit(segment_pattern), 0
    )
    return F.substring(
        text,
        1,
        F.aggregate(segments, make_state(F.lit(1), F.lit(1)), update_state, get_length),
    )


def _object_pattern(max_depth: int) -> str:
    """Build a regex that matches an object, consuming the rest of the input if nesting exceeds ``max_depth``."""
    nested_pattern = f"|{_object_pattern(max_depth - 1)}" if max_depth else r"|\{.*+"
    return rf'\{{(?:[^{{}}"]+|{_STRING_OR_TRUNCATED}{nested_pattern})*+\}}?+'
