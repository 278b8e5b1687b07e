"""Streaming jobs. Each processes all available files and returns its output table.

Given an ``inbox`` and an ``out_dir``, a job resumes from its checkpoint on every start. Without
an inbox, it replays the stored table in micro-batches, as in a backfill.

Rows can arrive arbitrarily late, so permanent state, such as the calls already counted, is stored in
tables. The state store is used only for bounded state: one row per active run or calendar day.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import billing, monitoring
from tallyhouse.operators.billing import ITEM_KEY, STATUS_COLUMNS
from tallyhouse.operators.extracts import compare_totals
from tallyhouse.operators.run_summary import SUMMARY_COLUMNS, extend_run_summary
from tallyhouse.operators.steps import DETAIL_COLUMNS, prepare_steps
from tallyhouse.plans.item_tables import ItemStatusStore
from tallyhouse.plans.log_tables import CallBatch, RunLog
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import (
    materialized,
    resolve_output_folder,
    temporary_folder,
)
from tallyhouse.sources.inputs import read_inputs
from tallyhouse.sources.tables import AppendTable, UpsertTable
from tallyhouse.streaming.feeds import StreamSource
from tallyhouse.streaming.silent_runs import (
    LOCAL_SESSION_MERGE_CONF,
    ExpiringRunLog,
    silence_alerts,
)

# State is one row per day, so a few partitions are enough regardless of slip volume.
DAILY_PARTITIONS = 4


def stream_flush_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Append each micro-batch of calls to the detail table and quarantine malformed calls."""
    out_folder = resolve_output_folder(spark, out_dir) / "stream_flush_steps"
    run_log = RunLog(out_folder)

    def process_batch(calls: DataFrame, _: int) -> None:
        run_log.receive(calls, run_log.append_buffered_detail)

    StreamSource("step_calls", data_dir, out_folder, inbox).catch_up(process_batch)
    return run_log.detail.read().select(*DETAIL_COLUMNS)


def stream_run_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally update the run summary, handling late, duplicate and out-of-order calls."""
    out_folder = resolve_output_folder(spark, out_dir) / "stream_run_summary"
    run_log = RunLog(out_folder)

    def process_batch(calls: DataFrame, _: int) -> None:
        run_log.receive(calls, run_log.append_buffered_detail)
        run_log.upsert_summary(extend_run_summary)

    StreamSource("step_calls", data_dir, out_folder, inbox).catch_up(process_batch)
    return run_log.summary.read().select(*SUMMARY_COLUMNS)


def stream_hourly_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Count calls, failures and rejected rows per area and hour. Late calls update the hour they belong to."""
    out = resolve_output_folder(spark, out_dir) / "stream_hourly_errors"
    counted = AppendTable(out / "counted_calls")
    hourly = UpsertTable(out / "hourly_errors", monitoring.HOUR_KEY)

    def process_batch(calls: DataFrame, _: int) -> None:
        counted.commit(
            CallBatch(calls).not_yet_in(
                counted, monitoring.compute_hourly_increments(prepare_steps(calls))
            )
        )
        for batch_id in counted.batches_not_in(hourly):
            existing_counts = hourly.read() if batch_id > 0 else None
            hourly.commit(
                monitoring.merge_hourly_counts(
                    existing_counts, counted.read_batch(batch_id)
                ),
                batch_id,
            )

    StreamSource("step_calls", data_dir, out, inbox).catch_up(process_batch)
    return hourly.read().drop("changed_in")


def stream_closed_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track open runs across micro-batches and emit each run when its final step or an error arrives."""
    out_folder = resolve_output_folder(spark, out_dir) / "stream_closed_runs"
    run_log = RunLog(out_folder)

    def process_batch(calls: DataFrame, _: int) -> None:
        run_log.receive(calls, run_log.append_buffered_detail)
        run_log.close_runs()

    StreamSource(
        "step_calls", data_dir, out_folder, inbox, ordered_by="call_seq"
    ).catch_up(process_batch)
    return run_log.closed_runs.read()


def stream_expire_open_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    silent_days: int = 30,
) -> DataFrame:
    """Build the staged run log with bounded state. Rows are closed, open, or expired after an inactivity timeout."""
    out_folder = resolve_output_folder(spark, out_dir) / "stream_expire_open_runs"
    run_log = ExpiringRunLog(out_folder, timedelta(days=silent_days))
    StreamSource(
        "step_calls", data_dir, out_folder, inbox, ordered_by="call_seq"
    ).catch_up(run_log.add_batch)
    return run_log.read()


def stream_stalled_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    silent_hours: int = 6,
    state_partitions: int = 0,
) -> DataFrame:
    """Emit an alert whenever an open run is inactive for more than ``silent_hours``.

    ``state_partitions`` defaults to one per core and cannot be changed after the first start.
    """
    out_folder = resolve_output_folder(spark, out_dir) / "stream_stalled_runs"
    alerts = AppendTable(out_folder / "silence_alerts")
    conf = LOCAL_SESSION_MERGE_CONF | _state_partition_conf(
        state_partitions or spark.sparkContext.defaultParallelism
    )
    source = StreamSource(
        "step_calls", data_dir, out_folder, inbox, ordered_by="called_at"
    )
    source.maintain(
        alerts,
        lambda calls: silence_alerts(calls, timedelta(hours=silent_hours)),
        "append",
        conf,
    )
    return alerts.read()


def stream_billing_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally update bill item status by upserting the items affected by each micro-batch of lines."""
    out_folder = resolve_output_folder(spark, out_dir) / "stream_billing_rollup"
    status_store = ItemStatusStore(out_folder)
    with temporary_folder(spark) as scratch:
        headers, credit_items = read_inputs(
            spark, data_dir, "bill_headers", "credit_items"
        )
        account_terms, billable_items = run_concurrently(
            spark,
            lambda: materialized(billing.aggregate_account_terms(headers), scratch),
            lambda: materialized(billing.get_billable_items(credit_items), scratch),
        )

        def process_batch(lines: DataFrame, batch_id: int) -> None:
            status_store.upsert(
                billing.aggregate_billable_totals(lines, account_terms, billable_items),
                batch_id,
            )

        StreamSource("bill_lines", data_dir, out_folder, inbox).catch_up(process_batch)
    return status_store.totals.read().select(*ITEM_KEY, *STATUS_COLUMNS)


def stream_reconcile_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Reconcile daily source and target totals as slips arrive from both systems."""
    out_folder = resolve_output_folder(spark, out_dir) / "stream_reconcile_totals"
    daily_totals = UpsertTable(out_folder / "daily_totals", ["stat_dt"])
    source = StreamSource("slip_extracts", data_dir, out_folder, inbox)
    conf = _state_partition_conf(DAILY_PARTITIONS)
    source.maintain(
        daily_totals,
        lambda slips: compare_totals(slips, "stat_dt", "sales_amount"),
        "update",
        conf,
    )
    return daily_totals.read().drop("changed_in")


def _state_partition_conf(partitions: int) -> dict[str, str]:
    return {"spark.sql.shuffle.partitions": str(partitions)}
