"""Numeric parsing and arithmetic for log fields. Invalid input yields null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bucketlens.functions.headers import header_field

_INTEGER = r"\A *[-+]?0*\d{1,19} *\z"


def to_long(text: Column, if_empty: int | None = None) -> Column:
    """Parse ``text`` as a long, allowing a sign and surrounding spaces. Return null if it is invalid."""
    # A failed cast throws and catches an exception, which is much slower than validating first. Both checks
    # are in the first condition because subexpression elimination only covers expressions always evaluated twice.
    is_empty = text == ""
    return F.when(
        is_empty | text.rlike(_INTEGER),
        F.when(is_empty, if_empty).otherwise(text.try_cast("long")),
    )


def object_size(respheader: Column) -> Column:
    """Return the full object size in bytes: 0 if ``Fsize`` is missing, null if it is not an integer."""
    return to_long(header_field(respheader, "Fsize"), if_empty=0)


def content_length(header: Column) -> Column:
    """Bytes of one request or response body: ``Content-Length`` if it is a positive integer, else 0."""
    return F.greatest(to_long(header_field(header, "Content-Length")), F.lit(0))


def widen_to_decimal(amount: Column) -> Column:
    """Cast a long to decimal so that sums cannot overflow. Logged sizes can be unrealistically large."""
    return amount.cast("decimal(38, 0)")


def narrow_to_long(total: Column) -> Column:
    """Cast a ``widen_to_decimal`` value back to long, returning null on overflow."""
    return total.try_cast("long")


def byte_sum(amount: Column) -> Column:
    """Compute an exact sum, returning null on 64-bit overflow instead of failing the job."""
    return narrow_to_long(F.sum(widen_to_decimal(amount)))


def transfer_speed(size_bytes: Column, duration_ms: Column) -> Column:
    """Return the speed in bytes per millisecond (about kB/s), or null if the duration is zero."""
    return F.try_divide(size_bytes, duration_ms)


def floor_power_of_ten(number: Column) -> Column:
    """Round a positive integer down to a power of ten."""
    # Counting digits is exact, whereas a logarithm has rounding errors just below large powers of ten.
    return F.rpad(F.lit("1"), F.length(number.cast("string")), "0").cast("long")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Unlike ``/``, this is exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def nearest_rank(percentile: int, count: Column) -> Column:
    """Return the 1-based rank of ``percentile`` among ``count`` values in ascending order."""
    return integer_divide(count * percentile + 99, 100)
