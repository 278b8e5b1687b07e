"""Monitoring queries over the run log: load outcomes, stalled runs and performance."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.aggregates import aggregate_columns
from tallyhouse.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    hour_start,
    format_compact_month,
    integer_divide,
    seconds_between,
    timestamp_ntz_literal,
)
from tallyhouse.operators.skew import (
    skew_safe_join,
    top_n_per_group,
    with_preceding_aggregates,
)
from tallyhouse.operators.steps import (
    COUNTERS,
    FAILED,
    FINAL_STEP,
    RUN_KEY,
    sum_counters,
    run_date,
)
from tallyhouse.sources.folders import materialized

PERCENTILES = (50, 95, 99)
HOUR_KEY = ["hour_start", "area"]
HOURLY_COUNTS = ["calls", "failed_calls", "late_calls", "rejected_rows"]


def summarize_daily_loads(runs: DataFrame) -> DataFrame:
    """Summarize ``aggregate_run_facts`` by day and area: finished, failed and hidden-error runs, and row counts."""
    return runs.groupBy(run_date().alias("run_date"), "area").agg(
        count("*").alias("runs"),
        count_distinct("program_id").alias("programs"),
        count_if((col("call_count") > 1) & (col("step_no") >= FINAL_STEP)).alias(
            "finished_runs"
        ),
        count_if("last_failed").alias("failed_runs"),
        count_if(col("had_error") & ~col("last_failed")).alias("hidden_error_runs"),
        *aggregate_columns(F.sum, COUNTERS),
    )


def compute_partition_totals(detail: DataFrame) -> DataFrame:
    """Compute control totals for each ``run_date`` partition of a stored detail log."""
    return detail.groupBy("run_date").agg(
        count("*").alias("detail_rows"),
        count_distinct(*RUN_KEY).alias("runs"),
        count_if(col("result_code") == FAILED).alias("failed_rows"),
        F.sum("row_count").alias("row_total"),
        F.min("program_id").alias("first_program"),
        F.max("program_id").alias("last_program"),
    )


def compute_log_table_totals(
    summary: DataFrame, detail: DataFrame, new_since: datetime | str
) -> DataFrame:
    """Compute control totals per log table and ``run_date``, flagging dates affected by calls since ``new_since``."""

    def aggregate_totals(
        df: DataFrame, row_count: Column, *extra_aggregates: Column
    ) -> DataFrame:
        return df.groupBy("run_date").agg(
            struct(
                count("*").alias("stored_rows"),
                count_distinct("program_id").alias("programs"),
                count_if(col("result_code") == FAILED).alias("failed_rows"),
                F.sum(row_count).alias("row_total"),
            ),
            *extra_aggregates,
        )

    is_new = col("called_at") >= timestamp_ntz_literal(new_since)
    action = (
        when(bool_and(is_new), "added")
        .when(bool_or(is_new), "changed")
        .otherwise("kept")
    )
    summary_totals = aggregate_totals(summary, sum_counters()).toDF(
        "run_date", "summary"
    )
    detail_totals = aggregate_totals(detail, col("row_count"), action).toDF(
        "run_date", "detail", "action"
    )
    table_totals = summary_totals.join(detail_totals, "run_date", "full").unpivot(
        ["run_date", "action"], None, "log_table", "totals"
    )
    return table_totals.select("log_table", "run_date", "totals.*", "action")


def stalled_runs(
    runs: DataFrame, as_of: datetime | str, idle_timeout: timedelta
) -> DataFrame:
    """Return runs from ``aggregate_run_facts`` that neither finished nor failed and have exceeded ``idle_timeout``.

    A run is ``superseded`` if its program has started again since, in which case it needs no rerun.
    """
    now = timestamp_ntz_literal(as_of)
    is_stalled = (
        (col("highest_step") < FINAL_STEP)
        & ~col("last_failed")
        & (col("last_seen") < now - idle_timeout)
    )
    output_columns = [*RUN_KEY, "call_count", "step_no", "step_name", "last_seen"]
    runs = materialized(runs.select(*output_columns, is_stalled.alias("stalled")))
    latest_starts = runs.groupBy("program_id").agg(
        F.max("run_start").alias("newest_start")
    )
    return skew_safe_join(runs.filter("stalled"), latest_starts, ["program_id"]).select(
        *output_columns,
        integer_divide(seconds_between(col("last_seen"), now), SECONDS_PER_HOUR).alias(
            "silent_hours"
        ),
        (col("newest_start") > col("run_start")).alias("superseded"),
    )


def find_recovery_runs(runs: DataFrame) -> DataFrame:
    """Match each failed run from ``aggregate_run_facts`` to the next complete run for its program and base date.

    A running minimum in reverse chronological order finds the next complete run without a self-join.
    """
    ended_runs = runs.filter(
        col("last_failed") | (col("complete") & isnotnull("base_date"))
    )
    runs_with_recovery = with_preceding_aggregates(
        materialized(ended_runs.select(*RUN_KEY, "base_date", "error_no", "complete")),
        ["program_id", "base_date"],
        [desc("run_start")],
        -unix_date(run_date()),
        recovered_start=(F.min, when(col("complete"), col("run_start"))),
    )
    wait_seconds = seconds_between(col("run_start"), col("recovered_start"))
    return runs_with_recovery.filter(~col("complete")).select(
        *RUN_KEY,
        "base_date",
        "error_no",
        "recovered_start",
        wait_seconds.alias("wait_seconds"),
    )


def compute_peak_run_concurrency(typed_calls: DataFrame) -> DataFrame:
    """Compute the daily peak of concurrent runs from a running sum of start and end events.

    Events are pre-aggregated per second, so the running sum's input is bounded by the time range, not the run count.
    """
    run_intervals = typed_calls.groupBy(*RUN_KEY).agg(
        F.max("step_end").alias("run_end")
    )
    events = array(
        struct(col("run_start").alias("moment"), lit(1).alias("change")),
        struct(col("run_end").alias("moment"), lit(-1).alias("change")),
    )
    deltas_per_second = (
        run_intervals.filter(col("run_end") > col("run_start"))
        .select(inline(events))
        .groupBy("moment")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
    )
    event_date = col("moment").cast("date")
    active_count = col("change") + coalesce("active_before", lit(0))
    return (
        with_preceding_aggregates(
            deltas_per_second,
            [],
            ["moment"],
            event_date,
            active_before=(F.sum, col("change")),
        )
        .filter(col("started") > 0)
        .groupBy(event_date.alias("run_date"))
        .agg(
            F.sum("started").alias("runs_started"),
            F.max(active_count).alias("peak_runs"),
            min_by("moment", struct(-active_count, "moment")).alias("peak_at"),
        )
    )


def estimate_log_overhead(steps: DataFrame) -> DataFrame:
    """Estimate the seconds spent waiting on log calls per day and area, and how many buffering would save.

    Assumes a buffered run makes a single log call that takes as long as its slowest unbuffered call.
    """
    wait_seconds = epoch_seconds(col("returned_at")) - epoch_seconds(col("called_at"))
    runs = (
        steps.filter(col("returned_at") >= col("called_at"))
        .groupBy(*RUN_KEY, "area")
        .agg(
            count("*").alias("calls"),
            F.sum(wait_seconds).alias("waited"),
            F.max(wait_seconds).alias("slowest"),
        )
    )
    return runs.groupBy(run_date().alias("run_date"), "area").agg(
        count("*").alias("runs"),
        F.sum("calls").alias("calls"),
        F.sum("waited").cast("decimal(38,6)").alias("waited_seconds"),
        F.sum(col("waited") - col("slowest"))
        .cast("decimal(38,6)")
        .alias("avoidable_seconds"),
    )


def _filter_timed_steps(steps: DataFrame) -> DataFrame:
    return steps.filter(col("step_seconds") >= 0).withColumn(
        "run_month", format_compact_month(col("run_start"))
    )


def get_slowest_steps(steps: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` slowest steps per area and month."""
    group_columns = ["area", "run_month"]
    slowest_steps = top_n_per_group(
        _filter_timed_steps(steps),
        "place",
        group_columns,
        [desc("step_seconds"), "call_seq"],
        top_n,
    )
    return slowest_steps.select(
        *group_columns,
        "place",
        "call_seq",
        "program_id",
        "step_no",
        "step_name",
        "step_seconds",
    )


def compute_step_percentiles(steps: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Approximate step duration ``PERCENTILES`` per area and month, with a relative rank error of ``1 / accuracy``."""
    estimates = percentile_approx(
        "step_seconds", [p / 100 for p in PERCENTILES], accuracy
    )
    return (
        _filter_timed_steps(steps)
        .groupBy("area", "run_month")
        .agg(
            count("*").alias("step_count"),
            F.max("step_seconds").alias("max_seconds"),
            *(
                estimates[index].alias(f"p{p}_seconds")
                for index, p in enumerate(PERCENTILES)
            ),
        )
    )


def compute_hourly_increments(steps: DataFrame) -> DataFrame:
    """Compute each call's increments to the ``HOURLY_COUNTS`` for its area and hour."""
    event_time = coalesce("step_end", "called_at")
    is_late = col("called_at") > event_time + timedelta(hours=1)
    counts = [
        value.cast("long")
        for value in (lit(1), col("failed"), is_late, col("reject_count"))
    ]
    return steps.select("call_seq", hour_start(event_time), "area", *counts).toDF(
        "call_seq", *HOUR_KEY, *HOURLY_COUNTS
    )


def merge_hourly_counts(
    stored_counts: DataFrame | None, increments: DataFrame
) -> DataFrame:
    """Add the increments to the stored counts and return the updated totals for the affected hours and areas."""
    batch_totals = increments.groupBy(*HOUR_KEY).agg(
        *aggregate_columns(F.sum, HOURLY_COUNTS)
    )
    if stored_counts is None:
        return batch_totals
    previous_totals = stored_counts.select(
        *HOUR_KEY, struct(*HOURLY_COUNTS).alias("before")
    )
    updated_counts = {
        name: col(name) + coalesce(col("before")[name], lit(0))
        for name in HOURLY_COUNTS
    }
    return (
        batch_totals.join(previous_totals, HOUR_KEY, "left")
        .withColumns(updated_counts)
        .drop("before")
    )
