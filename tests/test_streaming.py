"""Tests for streaming jobs that read from an inbox directory and restart from their checkpoint for each delivery."""

import random
from datetime import datetime, timedelta

import pytest

from tallyhouse.plans import run_log_sql
from tallyhouse.streaming import jobs, jobs_sql
from tallyhouse.streaming.silent_runs import QUORUM
from tests.models import STAGED_COLUMNS, StagedRun, generate_irregular_calls
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_step_call,
    stop_at_commit,
    write_file,
)

START = datetime(2026, 3, 7, 23)


@pytest.fixture
def deliver(spark, odd_data, tmp_path):
    """Return a helper that writes any given rows to the inbox and runs a job on all available input."""

    def write_and_run(job, table_name: str, rows: list[dict], **options):
        if rows:
            write_file(
                tmp_path / "inbox" / f"{len(list(tmp_path.glob('inbox/*')))}.parquet",
                table_name,
                rows,
            )
        return job(
            spark, odd_data, str(tmp_path / "out"), str(tmp_path / "inbox"), **options
        )

    return write_and_run


@pytest.mark.parametrize(
    "job, table, order, last_written",
    [
        (jobs.stream_flush_steps, "step_calls", None, "step_detail"),
        (jobs.stream_run_summary, "step_calls", None, "run_summary"),
        (jobs.stream_hourly_errors, "step_calls", None, "hourly_errors"),
        (jobs.stream_closed_runs, "step_calls", "call_seq", "closed_runs"),
        (jobs.stream_billing_rollup, "bill_lines", None, "bill_item_totals"),
        (jobs.stream_reconcile_totals, "slip_extracts", None, "daily_totals"),
    ],
)
def test_restart_after_failure_processes_rows_exactly_once(
    deliver, odd_data, job, table, order, last_written
):
    rows = generate_edge_case_tables(seed=1)[table]
    if order:
        rows.sort(key=lambda row: row[order])
    first_batch = rows[: len(rows) // 2]
    second_batch = rows[len(rows) // 2 :]
    if table == "step_calls":
        second_batch += first_batch[::7]
    with stop_at_commit(last_written, 0, published=True):
        deliver(job, table, first_batch)
    with stop_at_commit(last_written, 1):
        deliver(job, table, second_batch)
    assert_matches_sql(
        deliver(job, table, []), odd_data, getattr(jobs_sql, job.__name__.upper())
    )


@pytest.mark.parametrize("files", [1, 5])
def test_stored_table_is_replayed_in_multiple_batches(spark, odd_data, tmp_path, files):
    slips = generate_edge_case_tables(seed=1)["slip_extracts"]
    for part in range(files):
        write_file(
            tmp_path / "slip_extracts.parquet" / f"{part}.parquet",
            "slip_extracts",
            slips[part::files],
        )
    for _ in range(2):
        totals_df = jobs.stream_reconcile_totals(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_matches_sql(totals_df, odd_data, jobs_sql.STREAM_RECONCILE_TOTALS)
    assert len(list(tmp_path.glob("out/*/daily_totals/batch=*"))) == 3
    assert any(tmp_path.glob("out/*/delivered")) == (files == 1)


def test_alert_requires_call_strictly_after_deadline(deliver):
    def collect_alerts(*calls: tuple[int, str, int, float]) -> list[tuple]:
        rows = [
            make_step_call(
                call_seq,
                step,
                program_id=program_id,
                called_at=START + timedelta(hours=hours),
            )
            for call_seq, program_id, step, hours in calls
        ]
        return sorted(
            deliver(jobs.stream_stalled_runs, "step_calls", rows)
            .select("call_seq", "deadline")
            .collect()
        )

    assert (
        collect_alerts(
            (1, "slow", 1, 0),
            (2, "punctual", 1, 0),
            (3, "done", 999, 0),
            (4, "other", 999, 6),
        )
        == []
    )
    assert collect_alerts((5, "punctual", 2, 6), (6, "malformed", 1000, 7)) == []
    assert collect_alerts((7, "slow", 2, 8), (2, "punctual", 1, 0)) == [
        (1, START + timedelta(hours=6))
    ]
    assert [
        call_seq
        for call_seq, _ in collect_alerts((8, "last", 1, 15), (1, "slow", 1, 0))
    ] == [1, 5, 7]


def test_alerts_have_microsecond_precision_and_dropped_calls_are_logged(
    deliver, caplog
):
    def collect_alert_seqs(call_seq: int, step: int, **time_offset: float) -> list[int]:
        row = make_step_call(
            call_seq,
            step,
            program_id=f"W{call_seq}",
            called_at=START + timedelta(**time_offset),
        )
        return [
            alert.call_seq
            for alert in deliver(
                jobs.stream_stalled_runs, "step_calls", [row]
            ).collect()
        ]

    assert (
        collect_alert_seqs(1, 1, microseconds=400)
        == collect_alert_seqs(2, 999, hours=6, microseconds=400)
        == []
    )
    assert (
        collect_alert_seqs(3, 999, hours=6, microseconds=401)
        == collect_alert_seqs(4, 1, hours=-1)
        == [1]
    )
    assert "1 row(s) of step_calls came out of order" in caplog.text


def test_expiry_tolerates_clock_skew_and_quarantines_malformed_calls(
    spark, deliver, tmp_path
):
    for batch_id in range(QUORUM + 1):
        timestamps = [START + timedelta(days=batch_id)] * QUORUM + [
            START + timedelta(days=365)
        ]
        calls = [
            make_step_call(
                batch_id * 10 + i, program_id=f"W{batch_id}{i}", called_at=ts
            )
            for i, ts in enumerate(timestamps)
        ]
        result_df = deliver(
            jobs.stream_expire_open_runs,
            "step_calls",
            [*calls, make_step_call(-1, 1000)],
        )
    assert [row.run_state for row in result_df.collect()] == ["open"] * (
        QUORUM + 1
    ) ** 2
    rejected_df = spark.read.parquet(
        str(tmp_path / "out" / "stream_expire_open_runs" / "rejected_calls")
    )
    assert_same_rows(rejected_df.select("call_seq", "reason"), [(-1, "step")])


def test_expiry_matches_per_batch_state_eviction_model(spark, deliver, tmp_path):
    calls = generate_irregular_calls(seed=9, count=300)
    for index, call in enumerate(calls):
        call["called_at"] = START + timedelta(hours=index)
    runs, last_seen, ended_rows, overdue_rows = {}, {}, [], []
    for offset in range(0, len(calls), 100):
        duplicates = random.Random(offset).sample(calls[:offset], offset // 5)
        overdue_rows += [
            (call["call_seq"],) for call in duplicates if call["program_id"] not in runs
        ]
        for call in calls[offset : offset + 100]:
            run = runs.setdefault(call["program_id"], StagedRun())
            run.log(call)
            ended_rows += [(*run.closed.pop(), "closed")] if run.closed else []
            last_seen[call["program_id"]] = call["called_at"]
        expiry_cutoff = sorted(last_seen.values())[-QUORUM] - timedelta(days=2)
        evicted_runs = {
            program_id: runs.pop(program_id)
            for program_id in list(runs)
            if last_seen[program_id] < expiry_cutoff
        }
        ended_rows += [
            (*run.open, "expired") for run in evicted_runs.values() if run.open
        ]
        result_df = deliver(
            jobs.stream_expire_open_runs,
            "step_calls",
            duplicates + calls[offset : offset + 100],
            silent_days=2,
        )

    open_rows = [(*run.open, "open") for run in runs.values() if run.open]
    assert {row[-1] for row in ended_rows + open_rows} == {"closed", "expired", "open"}
    assert_same_rows(
        result_df.select(*STAGED_COLUMNS, "run_state"), ended_rows + open_rows
    )
    output_dir = tmp_path / "out" / "stream_expire_open_runs"
    assert_same_rows(
        spark.read.parquet(str(output_dir / "overdue_steps")).select("call_seq"),
        overdue_rows,
    )
    state_df = (
        spark.read.parquet(str(output_dir / "run_memory" / "version-2"))
        .select("program_id", "expired")
        .distinct()
    )
    assert_same_rows(
        state_df,
        [(program_id, False) for program_id in runs]
        + [(program_id, True) for program_id in evicted_runs],
    )


def test_expiry_is_noop_when_no_run_times_out(spark, odd_data):
    result_df = jobs.stream_expire_open_runs(spark, odd_data, silent_days=1_000).drop(
        "run_state"
    )
    assert_matches_sql(result_df, odd_data, run_log_sql.RUN_LOG_STAGED)
