"""Jobs that ingest logging calls from load programs into the run log and maintain its tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators import changes, monitoring, staged_runs, step_buffers, steps
from tallyhouse.operators import run_summary as summaries
from tallyhouse.operators.run_summary import SUMMARY_COLUMNS
from tallyhouse.operators.steps import (
    DETAIL_COLUMNS,
    DETAIL_SCHEMA,
    RUN_KEY,
    STEP_COLUMNS,
)
from tallyhouse.plans.defaults import LAST_BUSINESS_DATE, NEW_BATCH_FROM
from tallyhouse.plans.log_tables import (
    DailyRunLog,
    CallBatch,
    RunLog,
    quarantine_malformed_calls,
)
from tallyhouse.sources.folders import Folder, resolve_output_folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.published import PartitionedTable, ReplaceTable
from tallyhouse.sources.tables import VersionedTable


def run_log_direct(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all calls in direct mode, writing one detail row per call, and return one summary row per run."""
    log = RunLog(resolve_output_folder(spark, out_dir) / "direct_log")
    log.load_direct(_read_calls(spark, data_dir))
    return log.summary.read().select(*SUMMARY_COLUMNS)


def run_log_staged(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all calls through the staging table and return the union of closed and open runs."""
    log = RunLog(resolve_output_folder(spark, out_dir) / "staged_log")
    log.load_staged(_read_calls(spark, data_dir))
    return log.closed_runs.read().unionByName(log.open_runs.read())


def run_log_buffered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all calls in a single buffer flush and return one summary row per run."""
    log = RunLog(resolve_output_folder(spark, out_dir) / "buffered_log")
    log.flush(_read_calls(spark, data_dir))
    return log.summary.read().select(*SUMMARY_COLUMNS)


def update_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_from: str = NEW_BATCH_FROM,
) -> DataFrame:
    """Load earlier calls, upsert those since ``new_from``, and return the summary with each row's merge action."""
    log = RunLog(resolve_output_folder(spark, out_dir) / "direct_log")
    for calls in _split_calls_by_date(_read_calls(spark, data_dir), new_from):
        log.load_direct(calls)
    return _read_summary_with_action(log)


def merge_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_from: str = NEW_BATCH_FROM,
) -> DataFrame:
    """Flush earlier calls, then those since ``new_from``, and return the summary with each row's merge action."""
    log = RunLog(resolve_output_folder(spark, out_dir) / "buffered_log")
    for calls in _split_calls_by_date(_read_calls(spark, data_dir), new_from):
        log.flush(calls)
    return _read_summary_with_action(log)


def maintain_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_from: str = NEW_BATCH_FROM,
    as_of: str = LAST_BUSINESS_DATE,
    days: int = 730,
) -> DataFrame:
    """Incrementally load a date-partitioned log, drop expired partitions, and return totals for the remaining ones."""
    log = DailyRunLog(resolve_output_folder(spark, out_dir) / "daily_log")
    for calls in _split_calls_by_date(_read_calls(spark, data_dir), new_from):
        log.load(calls)
    log.expire(as_of, days)
    return monitoring.compute_log_table_totals(
        log.summary.read(), log.detail.read(), new_from
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the direct-mode summary from all calls for audit or recovery, without accessing the stored log."""
    return summaries.run_summary(_read_steps(spark, data_dir))


def mark_known_runs(
    spark: SparkSession, data_dir: str, new_from: str = NEW_BATCH_FROM
) -> DataFrame:
    """Label each call received since ``new_from`` with its run state: new, open or recorded."""
    previous_calls, new_calls = _split_calls_by_date(
        _read_calls(spark, data_dir), new_from
    )
    labeled_steps = staged_runs.mark_known_runs(
        steps.prepare_steps(new_calls), steps.steps_with_repeats(previous_calls)
    )
    return labeled_steps.select("call_seq", *RUN_KEY, "run_state")


def replace_open_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_from: str = NEW_BATCH_FROM,
) -> DataFrame:
    """Update the table holding each open run's latest call with the calls received since ``new_from``."""
    previous_steps, new_steps = map(
        steps.steps_with_repeats,
        _split_calls_by_date(_read_calls(spark, data_dir), new_from),
    )
    table = VersionedTable(resolve_output_folder(spark, out_dir) / "open_calls")
    if not table.batches():
        table.commit(
            staged_runs.open_calls(previous_steps).withColumn("action", lit("inserted"))
        )
    return table.store(
        changes.replace_by_key(
            table.read(), new_steps, RUN_KEY, staged_runs.open_calls(new_steps)
        )
    )


def run_log_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose results differ between the direct, staged and buffered logging modes."""
    return staged_runs.compare_log_versions(_read_steps(spark, data_dir))


def reject_steps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed calls and return them with their rejection reasons."""
    log = RunLog(resolve_output_folder(spark, out_dir) / "direct_log")
    quarantine_malformed_calls(log.quarantine, CallBatch(_read_calls(spark, data_dir)))
    return log.quarantine.read().select("call_seq", *RUN_KEY, "reason")


def classify_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every program and target table with its area, subject, load type, schema and table name."""
    return steps.build_program_catalog(_read_calls(spark, data_dir))


def prepare_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw calls into typed step records with classification, counters, durations and status."""
    return _read_steps(spark, data_dir).select(*STEP_COLUMNS)


def step_detail_direct(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append direct-mode detail rows for calls not yet logged and return the detail table."""
    log = RunLog(resolve_output_folder(spark, out_dir) / "direct_log")
    log.append_direct_detail(CallBatch(_read_calls(spark, data_dir)))
    return log.detail.read().select(*DETAIL_COLUMNS)


def step_detail_buffered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append buffered-mode detail rows for calls not yet logged and return the detail table."""
    log = RunLog(resolve_output_folder(spark, out_dir) / "buffered_log")
    log.append_buffered_detail(CallBatch(_read_calls(spark, data_dir)))
    return log.detail.read().select(*DETAIL_COLUMNS)


def unnest_steps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's step records as a buffer, then explode the stored buffers into ordered detail rows."""
    table = ReplaceTable(resolve_output_folder(spark, out_dir) / "step_buffers")
    steps_with_duplicates = steps.steps_with_repeats(_read_calls(spark, data_dir))
    buffers = table.store(
        step_buffers.buffer_steps(
            _read_steps(spark, data_dir), repeated=steps_with_duplicates
        )
    )
    return steps.build_buffered_detail(step_buffers.unnest_steps(buffers)).select(
        *DETAIL_COLUMNS, "buffer_pos"
    )


def flush_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate step records by run and step, combining the retries of a step into one row."""
    return summaries.aggregate_buffered_steps(_read_steps(spark, data_dir))


def call_timings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latency of each logging call to a date-partitioned table."""
    table = PartitionedTable(
        resolve_output_folder(spark, out_dir) / "call_timings",
        "call_date",
        ["call_seq"],
    )
    return table.store(steps.call_timings(_read_calls(spark, data_dir)))


def write_partitioned_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the detail log partitioned by run date and clustered by run, and return per-partition totals."""
    table = _daily_detail_table(resolve_output_folder(spark, out_dir))
    table.commit(_build_dated_detail(_read_calls(spark, data_dir)))
    return monitoring.compute_partition_totals(table.read())


def retain_recent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = LAST_BUSINESS_DATE,
    days: int = 730,
) -> DataFrame:
    """Write the detail rows within the retention period. Each run is retained or dropped in full.

    Reads the log that ``write_partitioned_log`` wrote to ``out_dir``, pruning expired partitions. If there is no such
    log, builds it from the calls, with the retention filter pushed down to the scan.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    if (detail_table := _daily_detail_table(output_folder)).partitions():
        detail = detail_table.read(DETAIL_SCHEMA).select(*DETAIL_COLUMNS, "run_date")
    else:
        cutoff_date = (
            (date.fromisoformat(as_of) - timedelta(days)).isoformat().replace("-", "")
        )
        detail = _build_dated_detail(
            _read_calls(spark, data_dir).filter(col("run_start") >= cutoff_date)
        )
    retained = ReplaceTable(output_folder / "retained_step_detail").store(
        changes.retain_recent(detail, "run_date", as_of, days)
    )
    return retained.select("call_seq", *RUN_KEY, "run_date", "age_days")


def _daily_detail_table(output_folder: Folder) -> PartitionedTable:
    return PartitionedTable(
        output_folder / "daily_step_detail", "run_date", [*RUN_KEY, "call_seq"]
    )


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "step_calls")


def _read_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.prepare_steps(_read_calls(spark, data_dir))


def _split_calls_by_date(
    calls: DataFrame, new_from: str
) -> tuple[DataFrame, DataFrame]:
    is_new = col("called_at") >= timestamp_ntz_literal(new_from)
    return calls.filter(~is_new), calls.filter(is_new)


def _build_dated_detail(calls: DataFrame) -> DataFrame:
    detail = steps.build_direct_detail(
        steps.prepare_steps(calls), steps.get_opening_calls(calls)
    )
    return detail.select(*DETAIL_COLUMNS, "run_date")


def _read_summary_with_action(log: RunLog) -> DataFrame:
    action = when(
        col("changed_in") == log.summary.batches()[-1], col("action")
    ).otherwise("kept")
    return log.summary.read().select(*SUMMARY_COLUMNS, action.alias("action"))
