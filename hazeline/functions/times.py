"""Wall-clock time arithmetic.

Timestamps are ``timestamp_ntz``. This module avoids ``date_trunc`` and ``date_format``, which
convert through the session time zone and shift timestamps that fall in a daylight saving gap.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

_TIMESTAMP_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_SIGNED_YEAR = r"(?<!\p{Alnum})[+-]\d{4}"
_END_OF_DAY = r"(?<=[T ])24(?=:00(?::00)?\z)"


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Create a timestamp literal without a time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_timestamp(
    text: Column, formats: Sequence[str] = (), end_of_day: bool = False
) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with a T or space separator, returning null for invalid input.

    ``formats`` lists fallback Spark datetime patterns, without a time zone, to try in order. If
    ``end_of_day`` is set, exactly 24:00 is parsed as the start of the next day.
    """
    if end_of_day:
        day_offset = F.make_dt_interval(days=text.rlike(_END_OF_DAY).cast("int"))
        return (
            parse_timestamp(F.regexp_replace(text, _END_OF_DAY, "00"), formats)
            + day_offset
        )
    iso_ts = F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
    return F.coalesce(
        iso_ts, *(_parse_with_format(text, pattern) for pattern in formats)
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    """Parse as UTC to avoid daylight saving gaps, since Spark's only null-on-error parser is time-zone aware."""
    instant = F.try_to_timestamp(
        F.when(~text.rlike(_SIGNED_YEAR), F.concat(text, F.lit(" Z"))),
        F.lit(f"{pattern} X"),
    )
    ts = timestamp_ntz_literal("1970-01-01") + (
        F.unix_micros(instant) * F.expr("INTERVAL 1 MICROSECOND")
    )
    return F.when(F.year(ts) > 0, ts)


def day_of(ts: Column) -> Column:
    return ts.cast("date")


def month_of(ts: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day_of(ts), "month")


def epoch_hour(ts: Column) -> Column:
    """Return the number of hours from the Unix epoch to ``ts``, rounded down."""
    return F.unix_date(day_of(ts)) * 24 + F.hour(ts)


def from_epoch_hour(hour: Column) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_ntz_literal("1970-01-01") + F.make_dt_interval(hours=hour)


def hour_bit(ts_col: str) -> Column:
    """Encode the hour of day as one bit, so ``bit_or`` aggregates a day's distinct hours into a bitmask."""
    return F.expr(f"shiftleft(1, hour(`{ts_col}`))")


def epoch_micros(ts: Column) -> Column:
    seconds = (ts - timestamp_ntz_literal("1970-01-01")).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def hours_between(start_ts: Column, end_ts: Column) -> Column:
    return (epoch_micros(end_ts) - epoch_micros(start_ts)) / MICROS_PER_HOUR


def format_to_minute(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``, truncating the seconds."""
    return F.substring(ts.cast("string"), 1, 16)


def cyclic_encode(position: Column, period: int) -> tuple[Column, Column]:
    """Encode a cyclic feature as sine and cosine, so a model treats 23:00 and 00:00 as adjacent."""
    angle = position * (2 * math.pi) / period
    return F.sin(angle), F.cos(angle)
