"""One summary row per run, under the direct and the buffered way of logging.

Logging directly, the last call decides a run's status, so a later success hides an error. A buffer is
flushed with the greatest value of each status field, so any error in it wins. All folds here are
aggregates that combine before the shuffle; a run of any length costs one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.aggregates import aggregate_columns
from tallyhouse.operators.steps import (
    COUNTERS,
    FINAL_STEP,
    RUN_KEY,
    SUCCEEDED,
    enrich_calls,
    steps_with_repeats,
)

DIMENSION_COLUMNS = [
    "area",
    "subject",
    "load_kind",
    "schema_name",
    "table_name",
    "base_date",
    "round_no",
]
STATUS_COLUMNS = ["run_end", "run_elapsed", "result_code", "error_no", "error_text"]
SUMMARY_COLUMNS = """area subject load_kind program_id schema_name table_name base_date step_code run_start run_end
    run_elapsed round_no insert_count delete_count read_count reject_count finished result_code error_no
    error_text""".split()

# The typed fields from which a run's dimensions and its status derive.
FIRST_CALL_FIELDS = ["target_table", "base_date", "round_no"]
LAST_CALL_FIELDS = ["step_no", "step_end", "error_no", "error_detail"]


def aggregate_run_facts(steps: DataFrame) -> DataFrame:
    """One row per run: its first call's dimensions, its last call's status, and totals over all calls.

    Every fact is an aggregate of its own, so a query pays only for those that it reads.
    """
    runs = steps.groupBy(*RUN_KEY).agg(
        *aggregate_columns(min_by, FIRST_CALL_FIELDS, "call_seq"),
        *aggregate_columns(max_by, [*LAST_CALL_FIELDS, "step_name"], "call_seq"),
        *aggregate_columns(F.sum, COUNTERS),
        count("*").alias("call_count"),
        F.min("call_seq").alias("first_call"),
        F.max("call_seq").alias("last_call"),
        max_by("target_table", "call_seq").alias("last_target"),
        max_by("failed", "call_seq").alias("last_failed"),
        bool_or("failed").alias("had_error"),
        F.max("step_no").alias("highest_step"),
        F.max("step_end").alias("latest_end"),
        F.max("called_at").alias("last_seen"),
    )
    return enrich_runs(runs).withColumn(
        "complete", ~col("last_failed") & (col("step_no") >= FINAL_STEP)
    )


def aggregate_run_outcomes(calls: DataFrame) -> DataFrame:
    """From raw calls, the ``run_facts`` that are no counts or sums. They take a single shuffle."""
    return aggregate_run_facts(steps_with_repeats(calls)).drop("call_count", *COUNTERS)


def enrich_runs(runs: DataFrame) -> DataFrame:
    """Derive dimensions and status once per run, from its ``OPENING_FIELDS`` and ``CLOSING_FIELDS``."""
    return enrich_calls(
        runs.withColumns({"step_start": col("run_start"), "run_end": col("step_end")})
    )


def latest_runs(calls: DataFrame) -> DataFrame:
    """From raw calls, the outcome of each program's latest run and the program's number of runs."""
    return (
        aggregate_run_outcomes(calls)
        .groupBy("program_id")
        .agg(
            count("*").alias("runs"),
            F.max("run_start").alias("run_start"),
            *aggregate_columns(
                max_by, ["last_failed", "complete", "latest_end"], "run_start"
            ),
        )
    )


def summary_error_text(opens_run: Column) -> Column:
    """A missing error detail is stored as a space when a run is inserted and as nothing when updated."""
    return coalesce("error_text", when(opens_run, " ").otherwise(""))


def to_yn_flag(condition: Column) -> Column:
    return when(condition, "Y").otherwise("N")


def run_summary(steps: DataFrame) -> DataFrame:
    """The summary that logging the steps directly leaves, with each run's first and last call number."""
    runs = _with_direct_log_status(
        aggregate_run_facts(steps), opens_run=col("call_count") == 1
    )
    return runs.select(*SUMMARY_COLUMNS, "first_call", "last_call")


def extend_run_summary(summary: DataFrame | None, steps: DataFrame) -> DataFrame:
    """The touched runs of a stored ``run_summary`` as if the new steps had arrived in call order."""
    arrived = run_summary(steps)
    if summary is None:
        return arrived
    runs = (
        summary.select(*arrived.columns)
        .unionByName(arrived.withColumn("touched", lit(True)), allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(
            *aggregate_columns(
                min_by, [*DIMENSION_COLUMNS, "first_call"], "first_call"
            ),
            *aggregate_columns(
                max_by, [*STATUS_COLUMNS, "step_code", "last_call"], "last_call"
            ),
            *aggregate_columns(F.sum, COUNTERS),
            F.max("touched").alias("touched"),
        )
        .filter("touched")
    )
    has_text = (col("result_code") == SUCCEEDED) | ~col("error_text").isin(" ", "")
    raw = {
        "step_no": col("step_code").cast("long"),
        "error_text": when(has_text, col("error_text")),
    }
    return _with_direct_log_status(
        runs.withColumns(raw), col("first_call") == col("last_call")
    ).select(*arrived.columns)


def _with_direct_log_status(runs: DataFrame, opens_run: Column) -> DataFrame:
    finished = to_yn_flag((col("step_no") >= FINAL_STEP) & ~opens_run)
    return runs.withColumns(
        {"finished": finished, "error_text": summary_error_text(opens_run)}
    )


def update_run_log(summary: DataFrame | None, steps: DataFrame) -> DataFrame:
    """Log new steps directly against a stored summary; return the touched runs with an ``action``."""
    runs = _merge_stored_summary(
        aggregate_run_facts(steps), summary, keep=DIMENSION_COLUMNS
    )
    opens_run = (col("action") == "inserted") & (col("call_count") == 1)
    return _with_direct_log_status(runs, opens_run).select(*SUMMARY_COLUMNS, "action")


def aggregate_buffered_steps(steps: DataFrame) -> DataFrame:
    """Fold buffered records per run and step, so that the retries of a step become one row."""
    folded = steps.groupBy(*RUN_KEY, *DIMENSION_COLUMNS, "step_code").agg(
        *_flush_aggregates()
    )
    return folded.select(*(name for name in SUMMARY_COLUMNS if name != "finished"))


def flush_summary(steps: DataFrame) -> DataFrame:
    """Fold buffered records per run. A program flushes when it ends, so the run is always finished."""
    folded = steps.groupBy(*RUN_KEY).agg(
        *aggregate_columns(min_by, DIMENSION_COLUMNS, "call_seq"),
        F.max("step_code").alias("step_code"),
        *_flush_aggregates(),
    )
    return folded.withColumn("finished", lit("Y")).select(*SUMMARY_COLUMNS)


def _flush_aggregates() -> list[Column]:
    greatest = aggregate_columns(
        F.max, ["run_elapsed", "result_code", "error_no", "error_text"]
    )
    return [
        *aggregate_columns(F.sum, COUNTERS),
        F.max("step_end").alias("run_end"),
        *greatest,
    ]


def merge_run_log(summary: DataFrame | None, steps: DataFrame) -> DataFrame:
    """Merge a flush into a stored summary; return the touched runs with an ``action``."""
    merged = _merge_stored_summary(
        flush_summary(steps), summary, keep=[*DIMENSION_COLUMNS, "step_code"]
    )
    return merged.select(*SUMMARY_COLUMNS, "action")


def _merge_stored_summary(
    runs: DataFrame, summary: DataFrame | None, keep: Sequence[str]
) -> DataFrame:
    """Add the stored counters to the runs that are known, and restore their ``keep`` columns."""
    if summary is None:
        return runs.withColumn("action", lit("inserted"))
    stored = col("stored")
    return runs.join(
        summary.select(*RUN_KEY, struct(*keep, *COUNTERS).alias("stored")),
        RUN_KEY,
        "left",
    ).withColumns(
        {
            name: when(stored.isNull(), col(name)).otherwise(stored[name])
            for name in keep
        }
        | {name: col(name) + coalesce(stored[name], lit(0)) for name in COUNTERS}
        | {"action": when(stored.isNull(), "inserted").otherwise("updated")}
    )
