"""Operators for the verification report, which records schema check results by date, table and round."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    min_by,
    row_number,
    when,
)

from tallyhouse.functions.text import matches, trim_whitespace, zero_pad
from tallyhouse.functions.times import business_clock, timestamp_ntz_literal
from tallyhouse.operators.findings import TABLE_KEY

REPORT_KEY = [
    "base_date",
    "layer",
    "table_name",
    "column_name",
    "check_class",
    "check_type",
    "round_no",
]
MAX_ROUND = 99

# Constant column values for all schema check report rows, and for tables that passed.
SCHEMA_CHECK_TYPE = "04"
CHECK_PROGRAM_ID = "MCSBM_008_01"
FIXED_FIELDS = {
    "column_name": "BI메타검증_테이블단위",
    "check_type": SCHEMA_CHECK_TYPE,
    "description": "테이블메타검증",
    "param_value": " ",
    "population": 1,
}
PASSED_FIELDS = {
    "check_class": "03",
    "result_flag": 0,
    "report": "BI메타검증결과 테이블 정상매핑됨",
}


class RoundLimitExceededError(RuntimeError):
    """Raised when a date's next round number would exceed two digits."""


def _schema_check_round() -> Column:
    is_schema_check_round = (col("check_type") == SCHEMA_CHECK_TYPE) & matches(
        col("round_no"), "[0-9]{1,2}"
    )
    return when(is_schema_check_round, col("round_no").cast("long"))


def get_next_report_rounds(history: DataFrame, base_date: str) -> DataFrame:
    """Return the last and next round numbers for each date in the history, always including ``base_date``."""
    requested_date = history.sparkSession.range(1).select(
        lit(base_date).alias("base_date")
    )
    last_round = col("last_round")
    return (
        history.unionByName(requested_date, allowMissingColumns=True)
        .groupBy("base_date")
        .agg(coalesce(F.max(_schema_check_round()), lit(0)).alias("last_round"))
        .withColumn(
            "next_round", when(last_round < MAX_ROUND, zero_pad(last_round + 1, 2))
        )
        .withColumn("exhausted", last_round >= MAX_ROUND)
    )


def build_report_rows(
    results: DataFrame,
    history: DataFrame,
    started_at: datetime,
    program_id: str = CHECK_PROGRAM_ID,
) -> DataFrame:
    """Build report rows from per-table results, using the next round number for the check's start date."""
    base_date = started_at.strftime("%Y%m%d")
    round_no = get_next_report_rounds(
        history.filter(col("base_date") == base_date), base_date
    ).first()["next_round"]
    if round_no is None:
        raise RoundLimitExceededError(
            f"{base_date} already has {MAX_ROUND} rounds of the schema check"
        )
    fields = {
        **FIXED_FIELDS,
        "base_date": base_date,
        "round_no": round_no,
        "program_id": program_id,
    }
    timestamps = {
        "started_at": timestamp_ntz_literal(started_at),
        "loaded_at": timestamp_ntz_literal(business_clock()),
    }
    return results.withColumns(
        {name: lit(value) for name, value in fields.items()} | timestamps
    )


def require_unique_keys(new_rows: DataFrame, history: DataFrame) -> None:
    """Raise ``ValueError`` if the history would contain duplicate report keys after appending ``new_rows``."""
    keys = new_rows.select(*REPORT_KEY).union(history.select(*REPORT_KEY))
    duplicate = keys.groupBy(*REPORT_KEY).count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(f"the report key would repeat: {duplicate.asDict()}")


def get_passed_tables(
    catalog: DataFrame, findings: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Return a passing result for each existing table that is not excluded and has no findings."""
    existing = catalog.filter(col("side") == "actual").select(*TABLE_KEY).distinct()
    flagged_or_excluded = (
        findings.select("layer", trim_whitespace("table_name").alias("table_name"))
        .unionByName(excluded)
        .distinct()
    )
    passed = existing.join(flagged_or_excluded, TABLE_KEY, "left_anti")
    return passed.withColumns(
        {name: lit(value) for name, value in PASSED_FIELDS.items()}
    )


def detect_status_changes(history: DataFrame) -> DataFrame:
    """Compare each table's latest check with the previous one to detect fixes and regressions.

    The history is first aggregated to one row per check, which limits each table to 100 rows per day.
    """
    checks = (
        history.withColumn("round", _schema_check_round())
        .filter(isnotnull("round") & col("result_flag").isin(0, 1))
        .groupBy(*TABLE_KEY, "base_date", "round")
        .agg((F.max("result_flag") == 1).alias("failed"))
    )
    recency_rank = (
        row_number().over(
            Window.partitionBy(*TABLE_KEY).orderBy(desc("base_date"), desc("round"))
        )
        - 1
    )
    is_failing, was_failing = (
        F.max(when(col("age") == rank, col("failed"))) for rank in (0, 1)
    )
    status = (
        when(
            was_failing.isNull(), when(is_failing, "first_fail").otherwise("first_pass")
        )
        .when(was_failing, when(is_failing, "still_failing").otherwise("fixed"))
        .otherwise(when(is_failing, "regressed").otherwise("still_passing"))
    )
    return (
        checks.withColumn("age", recency_rank)
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("check_count"),
            min_by("base_date", "age").alias("last_date"),
            min_by("round", "age").alias("last_round"),
            coalesce(F.min(when(~col("failed"), col("age"))), count("*")).alias(
                "failing_streak"
            ),
            status.alias("status"),
        )
    )
