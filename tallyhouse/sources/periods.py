"""Read one day or month of a table using filters that support predicate pushdown."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, concat, date_add, lit, trunc
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from tallyhouse.functions.text import named
from tallyhouse.functions.times import (
    BUSINESS_ZONE,
    to_business_time,
    parse_compact_date,
    day,
)

PERIODS = ("day", "month")
PERIOD_TYPES = (StringType, DateType, TimestampNTZType, TimestampType)


def scan_period(df: DataFrame, column: str, period: str) -> DataFrame:
    """Filter to one yyyyMMdd day or yyyyMM month. The period is required to prevent full table scans."""
    return df.filter(in_period(df, column, period))


def in_period(df: DataFrame, column: str, period: str) -> Column:
    """Build a predicate matching dates and timestamps within the period, or strings equal to it.

    For time zone-aware timestamps, the period bounds are in the business time zone.
    """
    start = day(first_day(period))
    end = add_months(start, 1) if len(period) == 6 else date_add(start, 1)
    match df.schema[column].dataType:
        case StringType():
            return named(column) == period
        case DateType() | TimestampNTZType() as dtype:
            start, end = start.cast(dtype), end.cast(dtype)
        case TimestampType() as dtype:
            start, end = (
                concat(bound, lit(f" 00:00:00 {BUSINESS_ZONE}")).cast(dtype)
                for bound in (start, end)
            )
        case dtype:
            raise TypeError(
                f"{column} is {dtype.simpleString()}, not a date, time or text"
            )
    return (named(column) >= start) & (named(column) < end)


def period_start(df: DataFrame, column: str, granularity: str) -> Column:
    """Truncate a column to the start date of its "day" or "month".

    Strings must be a valid date in exactly yyyyMMdd or yyyyMM format, respectively; otherwise the result is null.
    """
    value = named(column)
    match df.schema[column].dataType:
        case StringType():
            return parse_compact_date(
                concat(value, lit("01")) if granularity == "month" else value
            )
        case TimestampType():
            value = to_business_time(value)
    return (
        trunc(value.cast("date"), "month")
        if granularity == "month"
        else value.cast("date")
    )


def first_day(period: str) -> date:
    """Validate a yyyyMMdd or yyyyMM period and return its start date."""
    if not isinstance(period, str) or not re.fullmatch("[0-9]{6}|[0-9]{8}", period):
        raise ValueError(f"a period is yyyyMM or yyyyMMdd, not {period!r}")
    try:
        return date(int(period[:4]), int(period[4:6]), int(period[6:] or 1))
    except ValueError as error:
        raise ValueError(f"the period {period!r} is not in the calendar") from error
