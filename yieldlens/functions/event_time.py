"""Event-time parsing and calendar helpers that do not depend on the
session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted test-time text: date, `T` or one blank, time, up to six fraction
# digits, then an optional `Z` or +HH:mm / -HH:mm offset.
TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_event_ts(c: str | Column) -> Column:
    """Read ISO-8601 test-time text as an instant.

    Text without an offset is UTC.  Text of any other layout, or naming a
    date or time that does not exist, gives NULL instead of failing the job.
    """
    c = F.col(c) if isinstance(c, str) else c
    with_zone = F.when(c.rlike(_ZONE_PATTERN), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(TIMESTAMP_PATTERN), with_zone.try_cast("timestamp"))


def _floor_div(a: Column, b: int) -> Column:
    """a / b rounded down, in whole numbers (a double can't hold far times to
    the microsecond)."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The instant cut down to the start of its UTC hour."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(_floor_div(F.unix_micros(ts), _MICROS_PER_HOUR) * F.lit(_MICROS_PER_HOUR))


def landing_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """Date of the landing directory parts; NULL when they name no date."""
    text = F.format_string("%04d-%02d-%02d", F.col(year), F.col(month), F.col(day))
    return F.try_to_date(text, "yyyy-MM-dd")


def week_start(d: str | Column) -> Column:
    """Monday on or before the date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_trunc("week", d).cast("date")
