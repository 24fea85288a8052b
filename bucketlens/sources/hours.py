"""Ranges of hourly archive partitions."""

from __future__ import annotations

import re
from calendar import timegm
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketlens.functions.times import HOUR, partition_start_time


@dataclass(frozen=True)
class HourRange:
    """A contiguous range of hourly partitions, from ``first`` to ``last`` inclusive."""

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range ends ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def parse(
        cls,
        date_from: date | str | None = None,
        hour_from: int | str = 0,
        date_to: date | str | None = None,
        hour_to: int | str | None = None,
    ) -> HourRange:
        """Parse a range from ``YYYY-MM-DD`` dates and hours from 0 to 23.

        The start defaults to hour 0 of today. The end date and hour default to the start date and hour.
        Malformed values and reversed ranges raise ``ValueError``.
        """
        first = _hour(date.today() if date_from is None else date_from, hour_from)
        last = _hour(
            first.date() if date_to is None else date_to,
            hour_from if hour_to is None else hour_to,
        )
        return cls(first, last)

    @classmethod
    def of_day(cls, day: date | str) -> HourRange:
        """Return the range covering all 24 hours of ``day``."""
        return cls.parse(day, 0, day, 23)

    def dates(self) -> list[date]:
        """Return the dates that overlap the range, in ascending order."""
        num_days = (self.last.date() - self.first.date()).days + 1
        return [
            self.first.date() + timedelta(days=offset) for offset in range(num_days)
        ]

    def touches(self, day: str) -> bool:
        """Return whether the range overlaps ``day`` (``YYYY-MM-DD``)."""
        return str(self.first.date()) <= day <= str(self.last.date())

    def holds(self, day: str, hour: str) -> bool:
        """Return whether the range contains ``hour`` of ``day`` (``YYYY-MM-DD``)."""
        return self.first <= _hour(day, hour) <= self.last

    def holds_folder(self) -> Column:
        """Return a partition filter matching rows whose ``date`` and ``hour`` are in the range."""
        return partition_start_time().between(
            timegm(self.first.timetuple()), timegm(self.last.timetuple())
        )


def get_archive_span(log: DataFrame, *other_logs: DataFrame, step: int = HOUR) -> range:
    """Return epoch seconds from the start of the logs' first hourly partition to the end of the last, by ``step``.

    Only partition columns are read. An exported table, which has ``date`` but no ``hour``, spans whole
    days. The range is empty if the logs have no rows.
    """
    partitions_df = _select_partition_columns(log)
    for other_log in other_logs:
        partitions_df = partitions_df.union(_select_partition_columns(other_log))
    first, last = partitions_df.agg(
        F.min(partition_start_time()), F.max(partition_start_time())
    ).first()
    return range(0, 0, step) if first is None else range(first, last + HOUR, step)


def _select_partition_columns(log: DataFrame) -> DataFrame:
    return log.select(
        "date",
        "hour" if "hour" in log.columns else F.explode(F.lit([0, 23])).alias("hour"),
    )


def _hour(day: date | str, hour: int | str) -> datetime:
    if not re.fullmatch(r"[01]?[0-9]|2[0-3]", str(hour)):
        raise ValueError(f"an hour must be a whole number from 0 to 23, not {hour!r}")
    if isinstance(day, str):
        day = datetime.strptime(day, "%Y-%m-%d").date()
    return datetime.combine(day, time(int(hour)))
