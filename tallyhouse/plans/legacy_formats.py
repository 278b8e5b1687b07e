"""Jobs for legacy data formats: byte-width text fields and compact date strings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_diff, isnotnull, lit

from tallyhouse.functions.byte_width import register_byte_functions
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators import business_dates, legacy_text
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.steps import deduplicate_calls
from tallyhouse.plans.defaults import CHECK_INSTANT
from tallyhouse.sources.inputs import read_input

# Declared byte widths, in the legacy encoding, of text columns that are written back to the legacy systems.
BYTE_LIMITS = {
    "step_calls": {
        "program_id": 100,
        "step_name": 100,
        "target_table": 200,
        "error_no": 200,
    },
    "meta_findings": {"table_name": 100, "column_name": 120, "message": 5000},
    "slip_extracts": {"merchant_name": 20},
}

# Start position (1-based) and length, in bytes, of each field in a slip's fixed-width record.
SLIP_LAYOUT = {
    "merchant_code": (1, 8),
    "merchant_text": (9, 20),
    "district": (29, 10),
    "amount_text": (39, 10),
    "memo": (49, None),
}

SLIP_TEXT_QUERY = """
    SELECT slip_no, side,
        byte_length_euckr(legacy_record) AS record_bytes,
        substrb_euckr(legacy_record, -9, NULL) AS record_tail,
        substrb_euckr(merchant_name, 0, 7) AS name_head,
        substrb_euckr(merchant_name, -20, 5) AS name_back,
        substrb_euckr(merchant_name, purchase_count, 5 - purchase_count) AS name_part
    FROM {slips}"""


def measure_byte_widths(
    spark: SparkSession, data_dir: str, limits: Mapping = BYTE_LIMITS
) -> DataFrame:
    """Profile text column byte lengths in the legacy encoding and count values that exceed the declared width."""
    return union_all(
        legacy_text.measure_byte_widths(
            read_input(spark, data_dir, table_name), column_limits
        ).select(lit(table_name).alias("table_name"), "*")
        for table_name, column_limits in limits.items()
    )


def slice_byte_fields(
    spark: SparkSession, data_dir: str, layout: Mapping = SLIP_LAYOUT
) -> DataFrame:
    """Parse fixed-width slip records into fields by byte position without splitting multibyte characters."""
    fields = legacy_text.slice_byte_fields(
        read_input(spark, data_dir, "slip_extracts"), "legacy_record", layout
    )
    return fields.select("slip_no", "side", *layout)


def sql_with_byte_functions(
    spark: SparkSession, data_dir: str, query: str = SLIP_TEXT_QUERY
) -> DataFrame:
    """Run migrated SQL that uses the byte length and substring functions, binding the slips table to ``{slips}``."""
    register_byte_functions(spark)
    return spark.sql(query, slips=read_input(spark, data_dir, "slip_extracts"))


def parse_compact_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse slip approval timestamps and flag missing or invalid values."""
    slips = read_input(spark, data_dir, "slip_extracts").select(
        "slip_no", "side", "approved_text"
    )
    return business_dates.parse_compact_timestamps(
        slips, "approved_text", "approved_at"
    )


def with_base_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month, work date and month boundaries from each call's base date."""
    calls_with_period = business_dates.with_base_period(
        deduplicate_calls(read_input(spark, data_dir, "step_calls")), "base_date"
    )
    return calls_with_period.select(
        "call_seq", "base_date", "base_month", "work_date", "month_start", "month_end"
    )


def with_relative_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative date variables used by batch scripts for each program and base date in the log."""
    calls = read_input(spark, data_dir, "step_calls").filter(isnotnull("program_id"))
    base_dates = calls.select(
        "program_id", trim_whitespace("base_date").alias("base_date")
    ).distinct()
    return business_dates.with_relative_dates(base_dates, "base_date")


def with_audit_stamps(
    spark: SparkSession, data_dir: str, as_of: str = CHECK_INSTANT
) -> DataFrame:
    """Add audit columns to each slip, including load timestamp in Seoul time, business date and load lag in days."""
    slips_with_audit = business_dates.with_audit_stamps(
        read_input(spark, data_dir, "slip_extracts"), "loaded_at", as_of
    )
    lag_days = date_diff(col("loaded_seoul").cast("date"), "stat_dt").cast("long")
    return slips_with_audit.select(
        "slip_no",
        "side",
        "loaded_seoul",
        "business_date",
        lag_days.alias("lag_days"),
        "audit_date",
    )
