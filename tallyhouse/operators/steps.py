"""Transform raw run log calls from load programs into typed step records and detail rows.

The larger column expressions are cached so that streaming jobs do not rebuild them for every micro-batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    floor,
    instr,
    isnotnull,
    isnull,
    left,
    lit,
    substr,
    substring,
    when,
)

from tallyhouse.functions.text import matches, to_upper_case, zero_pad
from tallyhouse.functions.times import (
    parse_validated_compact_timestamp,
    format_duration,
    epoch_seconds,
    is_compact_timestamp,
    seconds_between,
    starts_with_month,
)
from tallyhouse.operators.skew import top_n_per_group
from tallyhouse.session import built_once

# Run log codes: the step from which a run counts as finished, the maximum step, the result codes, the error
# number for success, the default schema for unqualified table names, and the counter column for each DML type.
FINAL_STEP = 998
HIGHEST_STEP = 999
SUCCEEDED, FAILED = "00", "99"
NO_ERROR = "0"
UNKNOWN_SCHEMA = "ZZ"
COUNTERS = {
    "insert_count": "I",
    "delete_count": "D",
    "read_count": "L",
    "reject_count": "R",
}

# Maps program ID prefixes to areas. The first match takes precedence.
AREA_PREFIXES = {"MIG_": "MG", "AEB": "IF", "WF_": "STG", "M": "DM"}
OTHER_AREA = "DW"

RUN_KEY = ["program_id", "run_start"]
STEP_COLUMNS = """call_seq area subject load_kind program_id schema_name table_name step_name base_date step_code
    round_no run_start step_start step_end step_seconds step_elapsed run_elapsed insert_count delete_count
    read_count reject_count result_code error_no error_text is_final""".split()
DETAIL_COLUMNS = """call_seq area program_id step_name base_date step_code run_start step_start step_end
    step_elapsed row_count result_code error_no error_text""".split()

# Stored detail rows also carry the call's remaining fields, so ``build_step_records`` can rebuild the step
# records from them and summaries depend only on the detail table.
DETAIL_SCHEMA = """
    call_seq bigint, area string, program_id string, step_name string, base_date string, step_code string,
    run_start timestamp_ntz, step_start timestamp_ntz, step_end timestamp_ntz, step_elapsed string,
    row_count bigint, result_code string, error_no string, error_text string,
    target_table string, step_no bigint, error_detail bigint, dml_kind string, round_no string,
    called_at timestamp_ntz, run_date date"""

_TIMESTAMP_COLUMNS = ["run_start", "step_start", "step_end"]


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls by ``call_seq``. Redelivered calls are exact duplicates.

    Like ``dropDuplicates``, this also removes duplicates before the shuffle, but it avoids an aggregate per column.
    """
    return top_n_per_group(calls, "copy_no", ["call_seq"], ["call_seq"], 1).drop(
        "copy_no"
    )


@built_once
def reject_reason() -> Column:
    """Return the first validation rule that a raw call fails, or null if the call is valid."""
    run_start_valid, step_start_valid, step_end_valid = (
        is_compact_timestamp(col(name)) for name in _TIMESTAMP_COLUMNS
    )
    return (
        when(isnull("program_id") | isnull("run_start"), "key")
        .when(~(run_start_valid & step_start_valid & step_end_valid), "time")
        .when(isnull("step_no") | ~col("step_no").between(0, HIGHEST_STEP), "step")
        .when(~matches(col("row_count"), "[+-]?[0-9]{1,12}"), "count")
        .when(~starts_with_month(col("base_date")), "month")
    )


@built_once
def _parse_timestamps() -> dict[str, Column]:
    return {
        name: parse_validated_compact_timestamp(col(name))
        for name in _TIMESTAMP_COLUMNS
    }


def validate_calls(calls: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` column to raw calls, unless it is already present."""
    return (
        calls
        if "reason" in calls.columns
        else calls.withColumn("reason", reject_reason())
    )


def get_rejected_calls(calls: DataFrame) -> DataFrame:
    """Return the deduplicated invalid calls with all their columns and a rejection ``reason``."""
    return deduplicate_calls(validate_calls(calls).filter(isnotnull("reason")))


def run_date() -> Column:
    """Return the run's start date, which also applies to steps that run after midnight."""
    return col("run_start").cast("date")


def parse_calls(calls: DataFrame) -> DataFrame:
    """Filter to valid calls, cast their timestamps and row count, and add ``run_date``. Keeps duplicates."""
    typed_columns = {
        "row_count": col("row_count").try_cast("long"),
        "round_no": coalesce("round_no", lit(" ")),
    }
    valid_calls = validate_calls(calls).filter(isnull("reason")).drop("reason")
    return valid_calls.withColumns(_parse_timestamps() | typed_columns).withColumn(
        "run_date", run_date()
    )


def prepare_steps(calls: DataFrame) -> DataFrame:
    """Build one step record per distinct valid call, with its typed fields and all ``STEP_COLUMNS``."""
    return build_step_records(deduplicate_calls(parse_calls(calls)))


def steps_with_repeats(calls: DataFrame) -> DataFrame:
    """Like ``prepare_steps``, but skip the deduplication shuffle. Use when duplicates cannot affect the result."""
    return build_step_records(parse_calls(calls))


def build_step_records(parsed_calls: DataFrame) -> DataFrame:
    """Build step records from parsed calls or stored detail rows."""
    return route_row_counts(enrich_calls(parsed_calls))


def enrich_calls(parsed_calls: DataFrame) -> DataFrame:
    """Add the classification, status and duration columns derived from the typed fields."""
    return with_elapsed(
        normalize_status(split_table_names(classify_programs(parsed_calls)))
    )


def classify_programs(df: DataFrame) -> DataFrame:
    """Derive ``area``, ``subject`` and ``load_kind`` from the ``program_id`` naming convention."""
    return df.withColumn("area", _area_column()).withColumns(
        _subject_and_kind_columns()
    )


@built_once
def _area_column() -> Column:
    area_cases = [
        when(col("program_id").rlike(rf"(?i)\A{prefix}"), area)
        for prefix, area in AREA_PREFIXES.items()
    ]
    return coalesce(*area_cases, lit(OTHER_AREA))


@built_once
def _subject_and_kind_columns() -> dict[str, Column]:
    def extract_code(position: int, length: int = 1) -> Column:
        return substring("program_id", position, length)

    is_migration, is_interface, is_staging = (
        col("area") == area for area in ("MG", "IF", "STG")
    )
    subject = (
        when(is_migration, "MG")
        .when(is_interface, extract_code(4, 3))
        .when(is_staging, extract_code(7, 2))
        .otherwise(extract_code(4, 2))
    )
    is_initial_load = (
        when(is_migration, True)
        .when(is_interface, False)
        .when(is_staging, ~extract_code(4).isin("C", "c"))
        .otherwise(extract_code(2).isin("I", "i"))
    )
    return {
        "subject": to_upper_case(subject),
        "load_kind": when(is_initial_load, "INI").otherwise("CHG"),
    }


def split_table_names(classified: DataFrame) -> DataFrame:
    """Split ``target_table`` at its first dot. Interface programs keep the full name and use ``subject`` as the schema."""
    return classified.withColumns(_schema_and_table_columns())


@built_once
def _schema_and_table_columns() -> dict[str, Column]:
    target = col("target_table")
    is_interface = col("area") == "IF"
    dot_pos = instr(target, ".")
    schema = (
        when(is_interface, col("subject"))
        .when(dot_pos > 0, left(target, dot_pos - 1))
        .otherwise(UNKNOWN_SCHEMA)
    )
    return {
        "schema_name": schema,
        "table_name": when(is_interface, target).otherwise(substr(target, dot_pos + 1)),
    }


def route_row_counts(parsed_calls: DataFrame) -> DataFrame:
    """Add the four ``COUNTERS`` columns, assigning the row count to the one matching the call's DML type, if any."""
    return parsed_calls.withColumns(_counter_columns())


@built_once
def _counter_columns() -> dict[str, Column]:
    return {
        name: coalesce(when(col("dml_kind") == dml_kind, col("row_count")), lit(0))
        for name, dml_kind in COUNTERS.items()
    }


def normalize_status(parsed_calls: DataFrame) -> DataFrame:
    """Add the step code, result and error columns, and the ``failed`` and ``is_final`` flags."""
    return parsed_calls.withColumns(_status_columns())


@built_once
def _status_columns() -> dict[str, Column]:
    error_no = coalesce("error_no", lit(NO_ERROR))
    failed = error_no != NO_ERROR
    return {
        "step_code": zero_pad(col("step_no"), 3),
        "failed": failed,
        "result_code": when(failed, FAILED).otherwise(SUCCEEDED),
        "error_no": error_no,
        "error_text": when(failed, col("error_detail").cast("string")).otherwise(" "),
        "is_final": failed | (col("step_no") >= FINAL_STEP),
    }


def with_elapsed(parsed_calls: DataFrame) -> DataFrame:
    """Add the step duration in seconds, and the step and run durations in the log's display format."""
    return parsed_calls.withColumns(_duration_columns())


@built_once
def _duration_columns() -> dict[str, Column]:
    step_seconds = seconds_between(col("step_start"), col("step_end"))
    return {
        "step_seconds": step_seconds,
        "step_elapsed": format_duration(step_seconds),
        "run_elapsed": format_duration(
            seconds_between(col("run_start"), col("step_end"))
        ),
    }


def sum_counters() -> Column:
    return expr(" + ".join(COUNTERS))


def get_first_calls(calls: DataFrame) -> DataFrame:
    """Return each run's lowest valid ``call_seq`` as ``first_call``. Already aggregated input is returned unchanged."""
    if "first_call" in calls.columns:
        return calls
    return (
        parse_calls(calls).groupBy(*RUN_KEY).agg(F.min("call_seq").alias("first_call"))
    )


def get_opening_calls(
    calls: DataFrame, logged_runs: DataFrame | None = None
) -> DataFrame:
    """Return the first ``call_seq`` of each run not in ``logged_runs``. Accepts raw calls or ``get_first_calls`` output."""
    first_calls = get_first_calls(calls)
    if logged_runs is not None:
        first_calls = first_calls.join(
            logged_runs.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti"
        )
    return first_calls.select(col("first_call").alias("call_seq"))


def build_direct_detail(steps: DataFrame, opening_calls: DataFrame) -> DataFrame:
    """Build detail rows for unbuffered, per-call logging.

    Calls from ``get_opening_calls`` report the time since the run started instead of their own duration. The
    join key is ``call_seq``, which cannot be skewed and is already the partition key of ``steps``.
    """
    return steps.join(
        opening_calls.withColumn("opens_run", lit(True)), "call_seq", "left"
    ).withColumns(
        {
            "step_elapsed": when(col("opens_run"), col("run_elapsed")).otherwise(
                col("step_elapsed")
            ),
            "row_count": coalesce("row_count", lit(0)),
            "error_text": coalesce("error_text", lit(" ")),
        }
    )


def build_buffered_detail(steps: DataFrame) -> DataFrame:
    """Build detail rows for a buffer flush. Buffers retain only the row counts assigned to a counter column."""
    return steps.withColumn("row_count", sum_counters())


def build_program_catalog(calls: DataFrame) -> DataFrame:
    """Return each program and target table pair with its classification and distinct call count."""
    grouped = calls.filter(isnotnull("program_id")).groupBy(
        "program_id", "target_table"
    )
    return split_table_names(
        classify_programs(grouped.agg(count_distinct("call_seq").alias("calls")))
    ).select(
        "program_id",
        "target_table",
        "area",
        "subject",
        "load_kind",
        "schema_name",
        "table_name",
        "calls",
    )


def call_timings(calls: DataFrame, procedure_name: str = "sp_log") -> DataFrame:
    """Return the latency of each log call and its rejection reason, if any."""
    started_at = col("called_at")
    ended_at = col("returned_at")
    step_no = col("step_no")
    return deduplicate_calls(validate_calls(calls)).select(
        "call_seq",
        lit(procedure_name).alias("procedure_name"),
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        (floor(epoch_seconds(ended_at)) - floor(epoch_seconds(started_at)))
        .cast("long")
        .alias("elapsed_seconds"),
        "program_id",
        when(step_no.between(0, HIGHEST_STEP), zero_pad(step_no, 3)).alias("step_code"),
        coalesce("reason", lit(" ")).alias("error_message"),
        coalesce(ended_at, started_at).cast("date").alias("call_date"),
    )
