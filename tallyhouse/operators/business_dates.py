"""Derive batch date variables from a base date and add audit timestamps to loaded rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_sub,
    isnotnull,
    last_day,
    length,
    lit,
    rpad,
    sequence,
    substring,
    transform,
    trunc,
    when,
)

from tallyhouse.functions.text import named, trim_whitespace
from tallyhouse.functions.times import (
    business_clock,
    to_business_time,
    parse_compact_date,
    parse_compact_timestamp,
    format_compact_date,
    is_compact_period,
    format_compact_month,
    starts_with_month,
)

MONTHS_BACK = 14
SUPPORTED_YEARS = ("1900", "9998")


def parse_compact_timestamps(
    df: DataFrame, column: str, output_column: str, status_column: str = "status"
) -> DataFrame:
    """Parse a column of digit-only timestamps and add a parse status: ok, missing or invalid."""
    raw_value = named(column)
    parse_status = (
        when(isnotnull(output_column), "ok")
        .when(raw_value != "", "invalid")
        .otherwise("missing")
    )
    return df.withColumn(output_column, parse_compact_timestamp(raw_value)).withColumn(
        status_column, parse_status
    )


def with_base_period(df: DataFrame, column: str) -> DataFrame:
    """Add the month, working date and month bounds of a base date. Only its year and month must be valid."""
    base_date = named(column)
    month_start = col("month_start")
    base_month = when(starts_with_month(base_date), substring(base_date, 1, 6))
    work_date = when(
        month_start.isNull() | (length(trim_whitespace(base_date)) == 6), month_start
    ).otherwise(base_date)
    return (
        df.withColumn("base_month", base_month)
        .withColumn("month_start", concat("base_month", lit("01")))
        .withColumns(
            {
                "work_date": work_date,
                "month_end": format_compact_date(
                    last_day(parse_compact_date(month_start))
                ),
            }
        )
    )


def with_relative_dates(df: DataFrame, column: str) -> DataFrame:
    """Add the date variables used by batch scripts, keeping only rows whose base date is a valid date or month."""
    base_date = named(column)
    work_date = col("_day")
    month_start = trunc(work_date, "month")

    def format_relative_month(offset: Column | int) -> Column:
        return format_compact_month(add_months(month_start, offset))

    date_columns = {
        "work_date": format_compact_date(work_date),
        "base_month": format_relative_month(0),
        "month_start": format_compact_date(month_start),
        "month_end": format_compact_date(last_day(work_date)),
        "previous_day": format_compact_date(date_sub(work_date, 1)),
        "next_month": format_relative_month(1),
        "months_back": transform(
            sequence(lit(1), lit(MONTHS_BACK)), lambda n: format_relative_month(-n)
        ),
        "month_back_24": format_relative_month(-24),
        "previous_month_start": format_compact_date(add_months(month_start, -1)),
        "previous_month_end": format_compact_date(date_sub(month_start, 1)),
        "second_previous_month_end": format_compact_date(
            date_sub(add_months(month_start, -1), 1)
        ),
    }
    is_valid = is_compact_period(base_date) & substring(base_date, 1, 4).between(
        *SUPPORTED_YEARS
    )
    parsed_df = df.filter(is_valid).withColumn(
        "_day", parse_compact_date(rpad(base_date, 8, "01"))
    )
    return parsed_df.withColumns(date_columns).drop("_day")


def with_audit_stamps(
    df: DataFrame, loaded_at_column: str, as_of: datetime | str | None = None
) -> DataFrame:
    """Add the load timestamp, business date and audit date in Seoul time. The audit date uses ``as_of`` or now."""
    return df.withColumn(
        "loaded_seoul", to_business_time(named(loaded_at_column))
    ).withColumns(
        {
            "business_date": format_compact_date(col("loaded_seoul")),
            "audit_date": lit(f"{business_clock(as_of):%Y%m%d}"),
        }
    )
