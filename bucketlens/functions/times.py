"""Log timestamp conversions, all independent of the session and system time zones."""

from __future__ import annotations

import re
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
TEN_MINUTES = 600
HOUR = 3_600
DAY = 86_400

#: Prefix length for each time grain in a timestamp such as ``2024-02-28T12:57:30.573182Z``.
GRAINS = {"day": 10, "hour": 13, "ten_minutes": 15, "minute": 16, "second": 19}

_CLOCK_TIME = r"\A\d{4}-(?:0[1-9]|1[0-2])-[0-3]\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FIXED_ZONE = re.compile(r"UTC|[+-](?:0\d|1[0-7]):[0-5]\d")


def event_time(text: Column, zone: str = "UTC") -> Column:
    """Parse the leading timestamp of ``text`` in ``zone`` to epoch seconds, or null if missing or invalid.

    Fractional seconds and any trailing offset are ignored. ``zone`` is an offset such as ``+08:00`` or a
    region ID such as ``Asia/Shanghai``.
    """
    _validate_time_zone(zone)
    text_with_zone = F.concat(time_slot(text, "second"), F.lit(f" {zone}"))
    return F.when(
        text.rlike(_CLOCK_TIME), F.unix_seconds(text_with_zone.try_cast("timestamp"))
    )


def epoch_seconds(text: Column, zone: str = "UTC") -> Column:
    """Parse like ``event_time``, but return 0 for null input to match the parsed download table."""
    return F.when(text.isNull(), 0).otherwise(event_time(text, zone))


def time_slot(text: Column, grain: str = "ten_minutes") -> Column:
    """Truncate a timestamp string to one of ``GRAINS`` without validating the timestamp."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    return F.substring(text, 1, GRAINS[grain])


def floor_to(seconds: Column, interval: int) -> Column:
    """Round epoch seconds down to a multiple of ``interval`` seconds, including for times before 1970."""
    return seconds - F.pmod(seconds, F.lit(interval))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))


def utc_hour(seconds: Column) -> Column:
    """Extract the UTC hour of day (0-23) from epoch seconds."""
    return F.floor(F.pmod(seconds, F.lit(DAY)) / HOUR).cast("int")


def partition_start_time() -> Column:
    """Return the archive partition's start time in epoch seconds, from the ``date`` and ``hour`` columns."""
    return F.unix_date("date").cast("long") * DAY + F.col("hour") * HOUR


def _validate_time_zone(zone: str) -> None:
    if _FIXED_ZONE.fullmatch(zone):
        return
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError, OSError) as error:
        raise ValueError(f"unknown time zone {zone!r}") from error
