"""Helpers for compact date formats, durations and the business time zone.

Warehouse timestamps are wall-clock values. Spark's ``timestamp_diff``, ``date_trunc`` and
``date_format`` convert them through the session time zone, which shifts them around daylight saving
transitions, so these helpers use interval arithmetic instead.
"""

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    convert_timezone,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    pmod,
    replace,
    rpad,
    substring,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)

from tallyhouse.functions.text import matches, zero_pad

BUSINESS_ZONE = "Asia/Seoul"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
UNKNOWN_DURATION = "xx"

# These patterns match only valid months, dates and timestamps. A regex match is much cheaper than parsing,
# and keeps a filter's generated code small enough for the JVM to compile.
_MONTH_PATTERN = r"(?!0000)\d{4}(?:0[1-9]|1[0-2])"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_DAY_PATTERN = rf"{_MONTH_PATTERN}(?:0[1-9]|1\d|2[0-8]|(?<!02)(?:29|30)|(?<=0[13578]|1[02])31|(?<=(?:{_LEAP_YEAR_PATTERN})02)29)"
_TIMESTAMP_PATTERN = rf"{_DAY_PATTERN}(?:[01]\d|2[0-3])[0-5]\d[0-5]\d"
_EPOCH = "1970-01-01 00:00:00"


def day(value: date | str) -> Column:
    """Build a date literal from a date or ISO string."""
    return lit(date.fromisoformat(str(value)).isoformat()).cast("date")


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime or ISO string."""
    return lit(datetime.fromisoformat(str(value)).isoformat()).cast("timestamp_ntz")


def business_clock(instant: datetime | str | None = None) -> datetime:
    """Convert an instant (default: now) to a naive datetime in the business time zone."""
    dt = (
        datetime.now(UTC)
        if instant in (None, "now")
        else datetime.fromisoformat(str(instant))
    )
    if dt.tzinfo is None:
        raise ValueError(f"an instant needs a UTC offset: {instant!r}")
    return dt.astimezone(ZoneInfo(BUSINESS_ZONE)).replace(tzinfo=None)


def is_compact_timestamp(text: Column) -> Column:
    """Check whether the entire text is a valid yyyyMMddHHmmss timestamp."""
    return matches(text, _TIMESTAMP_PATTERN)


def parse_validated_compact_timestamp(text: Column) -> Column:
    """Parse text already validated by ``is_compact_timestamp``."""
    digits = text.try_cast("long")
    year, *rest = (integer_divide(digits, 10**power) for power in (10, 8, 6, 4, 2, 0))
    return try_make_timestamp_ntz(
        year.cast("int"), *((part % 100).cast("int") for part in rest)
    )


def parse_compact_timestamp(text: Column) -> Column:
    """Parse yyyyMMddHHmmss with up to six fractional-second digits, returning null for invalid input."""
    micros = rpad(substring(text, 15, 6), 6, "0").try_cast("long")
    return when(
        matches(text, _TIMESTAMP_PATTERN + r"\d{0,6}"),
        parse_validated_compact_timestamp(substring(text, 1, 14))
        + _microsecond_interval(micros),
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a strict yyyyMMdd date, returning null for invalid input."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(matches(text, _DAY_PATTERN), iso_date.try_cast("date"))


def is_compact_period(text: Column) -> Column:
    """Check whether the entire text is a valid yyyyMMdd date or yyyyMM month."""
    return matches(text, f"{_DAY_PATTERN}|{_MONTH_PATTERN}")


def starts_with_month(text: Column) -> Column:
    """Check whether the text starts with a valid yyyyMM month."""
    return text.rlike(rf"\A{_MONTH_PATTERN}")


def format_compact_date(value: Column) -> Column:
    """Format a date or wall-clock timestamp as yyyyMMdd."""
    return replace(value.cast("date").cast("string"), lit("-"))


def format_compact_month(value: Column) -> Column:
    """Format a date or wall-clock timestamp as yyyyMM."""
    return zero_pad(F.year(value) * 100 + month(value), 6)


def hour_start(timestamp: Column) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two wall-clock timestamps, negative if ``end`` precedes ``start``."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to exact fractional seconds since 1970-01-01 00:00:00."""
    return (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")


def format_duration(seconds: Column) -> Column:
    """Format a duration for the run log as HHMMSS, wrapping at 24 hours, or 'xx' if null."""
    wrapped_seconds = pmod(seconds, lit(SECONDS_PER_DAY))
    hhmmss = (
        integer_divide(wrapped_seconds, SECONDS_PER_HOUR) * 10_000
        + integer_divide(wrapped_seconds, 60) % 60 * 100
        + wrapped_seconds % 60
    )
    return coalesce(zero_pad(hhmmss, 6), lit(UNKNOWN_DURATION))


def to_business_time(instant: Column) -> Column:
    """Convert an instant to a wall-clock timestamp in the business time zone."""
    utc = timestamp_ntz_literal(_EPOCH) + _microsecond_interval(unix_micros(instant))
    return convert_timezone(lit("UTC"), lit(BUSINESS_ZONE), utc)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact for large values."""
    return call_function("div", dividend, lit(divisor))


def _microsecond_interval(micros: Column) -> Column:
    return expr("INTERVAL '0.000001' SECOND") * micros
