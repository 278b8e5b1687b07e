"""Small tests with hand-computed results, to catch logic errors shared by a job and its reference SQL."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from tallyhouse.plans import (
    billing,
    extracts,
    legacy_formats,
    monitoring,
    run_log,
    schedule,
    validation,
)
from tests.odd_tables import SENTINEL_DATE
from tests.support import assert_same_rows, make_step_call, records, write_inputs

DAY = date(2026, 1, 1)
MIDNIGHT = datetime(2026, 1, 1)
CUTOFF = datetime(2026, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, tables: job(spark, write_inputs(tmp_path, **tables))


LEDGER_INPUTS = {
    "bill_lines": records(
        "bill_no mgmt_no detail_code deleted installment_no month_count paid due_date last_receipt_date amount",
        [
            (1, 1, "00", 0, 0, 0, 1, DAY, DAY, 100),
            (1, 2, "00", 0, 2, 3, 0, date(2026, 5, 1), SENTINEL_DATE, 20),
            (1, 3, "00", None, 1, 1, 0, DAY, SENTINEL_DATE, 5),
            (1, 1, "01", 0, 0, 0, 0, DAY, None, None),
            (1, 9, "00", 0, 1, 1, 0, None, SENTINEL_DATE, 7),
            (2, 1, "00", 0, 1, 1, 0, DAY, SENTINEL_DATE, 9),
        ],
        product_code="101",
        member_no=77,
        hold_code="N",
    ),
    "bill_headers": records(
        "bill_no last_due_date last_receipt_date", [(1, DAY, DAY)] * 2
    ),
    "credit_items": records(
        "product_code mgmt_no deleted bill_code",
        [
            *[("101", 1, 0, "00"), ("101", 3, 0, "00")] * 2,
            ("101", 2, 0, "00"),
            (None, 1, 0, "00"),
        ]
        + [("101", 9, 1, "00"), ("101", 9, 0, "01")],
        bill_no=1,
        detail_code="00",
    ),
}


def test_member_status(run):
    assert_same_rows(
        run(billing.billing_member_status, LEDGER_INPUTS), [(77, 1, 2, 1, 1, 1, 2)]
    )


def test_line_disposition(run):
    expected = [
        ("202601", "kept", 1, 1, 100),
        ("202605", "kept", 1, 0, 20),
        ("202601", "deleted", 1, 0, 5),
    ]
    expected += [
        ("202601", "other_detail", 1, 0, None),
        ("202601", "no_header", 1, 0, 9),
    ]
    assert_same_rows(
        run(billing.billing_line_disposition, LEDGER_INPUTS),
        [*expected, ("none", "no_live_credit", 1, 0, 7)],
    )


def test_join_fanout(run):
    assert_same_rows(
        run(billing.billing_join_fanout, LEDGER_INPUTS),
        [(1, 3, 2, 4, 2, 24, 4), (2, 1, 0, 0, 0, 0, 0)],
    )


def test_active_credit_keys_and_unbilled_items(run):
    keys = [
        (1, "101", 1, "00"),
        (1, "101", 2, "00"),
        (1, "101", 3, "00"),
        (1, None, 1, "00"),
    ]
    assert_same_rows(run(billing.live_credit_keys, LEDGER_INPUTS), keys)
    assert_same_rows(
        run(billing.unbilled_credit_items, LEDGER_INPUTS),
        [(*keys[2], 2, 1), (*keys[3], 1, 0)],
    )


TWO_BATCH_INPUTS = {
    "step_calls": [
        make_step_call(1, 1, 10, program_id="kept"),
        make_step_call(2, 1, 10, program_id="ends", step_end="20260101000100"),
        *[
            make_step_call(
                20, 999, 5, program_id="ends", target_table="DW.NEW", called_at=CUTOFF
            )
        ]
        * 2,
        make_step_call(5, 999, 1, "E", program_id="reopens", step_end="20260101010000"),
        make_step_call(
            4, 7, 2, program_id="reopens", step_end="20260101000030", called_at=CUTOFF
        ),
        make_step_call(30, 999, 3, "E", program_id="new", called_at=CUTOFF),
    ]
}
UPSERT_COLUMNS = "program_id action table_name insert_count step_code run_elapsed finished result_code error_text".split()


def test_update_run_log(run):
    assert_same_rows(
        run(run_log.update_run_log, TWO_BATCH_INPUTS).select(UPSERT_COLUMNS),
        [
            ("kept", "kept", "T", 10, "001", "xx", "N", "00", " "),
            ("ends", "updated", "T", 15, "999", "xx", "Y", "00", " "),
            ("reopens", "updated", "T", 3, "007", "000030", "N", "00", " "),
            ("new", "inserted", "T", 3, "999", "xx", "N", "99", " "),
        ],
    )


def test_merge_run_log_upserts_second_batch(run):
    assert_same_rows(
        run(run_log.merge_run_log, TWO_BATCH_INPUTS).select(UPSERT_COLUMNS),
        [
            ("kept", "kept", "T", 10, "001", "xx", "Y", "00", " "),
            ("ends", "updated", "T", 15, "001", "xx", "Y", "00", " "),
            ("reopens", "updated", "T", 3, "999", "000030", "Y", "00", " "),
            ("new", "inserted", "T", 3, "999", "xx", "Y", "99", None),
        ],
    )


def test_mark_known_runs(run):
    marked_df = run(run_log.mark_known_runs, TWO_BATCH_INPUTS).select(
        "call_seq", "run_state"
    )
    assert_same_rows(marked_df, [(20, "open"), (4, "recorded"), (30, "new")])


def make_timed_call(
    call_seq: int, step: int, start: str, end: str, latency_seconds: int, **fields
) -> dict:
    timestamps = {"step_start": f"202601{start}", "step_end": f"202601{end}"}
    return make_step_call(
        call_seq,
        step,
        **timestamps,
        returned_at=MIDNIGHT + timedelta(seconds=latency_seconds),
        **fields,
    )


# Two runs of the same program: one fails, retries the step and completes; the other starts a second later with no errors.
RETRY_INPUTS = {
    "step_calls": [
        make_timed_call(1, 1, "01000010", "01000030", 1, rows=10),
        *[
            make_timed_call(
                2, 2, "01000030", "02000031", 4, rows=3, error_no="E", error_detail=42
            )
        ]
        * 2,
        make_timed_call(3, 2, "01000101", "01000100", 2, rows=4),
        make_timed_call(4, 999, "01000100", "01000120", 1, rows=8, dml_kind="U"),
        make_step_call(5, 1, 2, run_start="20260101000001", dml_kind="R"),
        make_step_call(6, 998, run_start="20260101000001"),
    ]
}


def test_direct_and_buffered_step_detail(run):
    columns = ["call_seq", "step_elapsed", "row_count", "error_text"]
    common_rows = [
        (2, "000001", 3, "42"),
        (3, "235959", 4, " "),
        (5, "xx", 2, " "),
        (6, "xx", 0, " "),
    ]
    direct_df = run(run_log.step_detail_direct, RETRY_INPUTS).select(columns)
    assert_same_rows(
        direct_df, [*common_rows, (1, "000030", 10, " "), (4, "000020", 8, " ")]
    )
    buffered_df = run(run_log.step_detail_buffered, RETRY_INPUTS).select(columns)
    assert_same_rows(
        buffered_df, [*common_rows, (1, "000020", 10, " "), (4, "000020", 0, " ")]
    )


def test_flush_rollup_aggregates_retries_into_one_row(run):
    rollup_df = run(run_log.flush_rollup, RETRY_INPUTS).filter("step_code = '002'")
    result_df = rollup_df.select(
        "insert_count",
        "run_end",
        "run_elapsed",
        "result_code",
        "error_no",
        "error_text",
    )
    assert_same_rows(
        result_df, [(7, datetime(2026, 1, 2, 0, 0, 31), "000100", "99", "E", "42")]
    )


def test_run_log_versions_differ_for_retried_run(run):
    expected = ("WCSAA_1", MIDNIGHT, "00", "00", "99", "Y", "Y", "Y", 17, 14, 17, 2)
    assert_same_rows(run(run_log.run_log_version_diff, RETRY_INPUTS), [expected])


def test_daily_load_summary(run):
    assert_same_rows(
        run(monitoring.daily_load_summary, RETRY_INPUTS),
        [(DAY, "DW", 2, 1, 2, 0, 1, 17, 0, 0, 2)],
    )


def test_slowest_steps(run):
    slowest_df = run(monitoring.slowest_steps, RETRY_INPUTS).select(
        "place", "call_seq", "step_seconds"
    )
    assert_same_rows(slowest_df, [(1, 2, 86_401), (2, 1, 20), (3, 4, 20)])


def test_log_overhead(run):
    assert_same_rows(
        run(monitoring.log_overhead, RETRY_INPUTS), [(DAY, "DW", 1, 4, 8, 4)]
    )


def test_stalled_runs(run):
    calls = [
        make_step_call(
            1,
            1,
            error_no="E",
            program_id="stalls",
            called_at=datetime(2026, 3, 30, 22, 30),
        ),
        make_step_call(2, 2, program_id="stalls"),
        make_step_call(
            3,
            1,
            program_id="stalls",
            run_start="20260331000000",
            called_at=datetime(2026, 3, 31),
        ),
        make_step_call(4, 998, program_id="ended"),
        make_step_call(5, 3, program_id="ended"),
        make_step_call(6, 1, error_no="E", program_id="failed"),
    ]
    expected = ("stalls", MIDNIGHT, 2, 2, None, datetime(2026, 3, 30, 22, 30), 25, True)
    assert_same_rows(run(monitoring.stalled_runs, {"step_calls": calls}), [expected])


def test_failed_run_recovery(run):
    outcomes = [
        (None, "202601"),
        ("A", "202601"),
        ("B", "202601"),
        (None, "202602"),
        ("C", None),
        (None, None),
    ]
    calls = [
        make_step_call(
            hour,
            999,
            error_no=error_no,
            base_date=base_date,
            run_start=f"202601010{hour}0000",
        )
        for hour, (error_no, base_date) in enumerate(
            [*outcomes, (None, "202601"), (None, "202601")]
        )
    ]
    recovery_df = run(monitoring.failed_run_recovery, {"step_calls": calls}).select(
        "error_no", "wait_seconds"
    )
    assert_same_rows(recovery_df, [("A", 5 * 3600), ("B", 4 * 3600), ("C", None)])


SNAPSHOT_INPUTS = {
    "snapshot_history": records(
        "snapshot_id side seq all_cnt stats_json",
        [
            (
                1,
                "source",
                3,
                10,
                '{"FILTER_CNT":4,"METRICS_CNT":{"sum_a":150E-2,"sum_gone":1}}',
            ),
            (
                2,
                "source",
                3,
                10,
                '{"FILTER_CNT":5,"METRICS_CNT":{"sum_a":1.5,"sum_b":null,"other":1}}',
            ),
            (
                3,
                "target",
                1,
                12,
                '{"METRICS_CNT":{"sum_b":null,"sum_a":1.495,"distinct_c":2}}',
            ),
        ],
        table_name="DW.T",
        stat_dt=DAY,
    )
}


def test_next_snapshot_versions(run):
    expected = [("source", DAY, 4, 2, 1), ("target", DAY, 2, 1, 0)]
    expected += [(side, date(2026, 3, 31), 1, 0, 0) for side in ("source", "target")]
    assert_same_rows(
        run(validation.next_snapshot_seq, SNAPSHOT_INPUTS).drop("table_name"), expected
    )


def test_reconcile_snapshots(run):
    assert_same_rows(
        run(validation.reconcile_snapshots, SNAPSHOT_INPUTS).drop(
            "table_name", "stat_dt"
        ),
        [
            ("ALL_CNT", 10, 12, 2, "mismatch"),
            ("FILTER_CNT", 5, None, None, "source_only"),
            ("sum_a", 1.5, 1.5, 0, "match"),
            ("sum_b", None, None, None, "match"),
            ("distinct_c", None, 2, None, "target_only"),
        ],
    )


def test_changes_between_snapshot_versions(run):
    changes_df = run(validation.snapshot_version_changes, SNAPSHOT_INPUTS).drop(
        "side", "table_name", "stat_dt"
    )
    assert_same_rows(
        changes_df, [(2, 1, 3, "FILTER_CNT", 4, 5), (2, 1, 3, "sum_gone", 1, None)]
    )


def test_count_outliers(run):
    counts_by_table = {
        "long": [49, 50, 99, 100, 100, 101, 150, 151],
        "short": [0, 100, 100, 100, 100, 100, "null"],
    }
    rows = [
        (name, day, count)
        for name, counts in counts_by_table.items()
        for day, count in enumerate(counts, 1)
    ]
    rows = [
        (i, name, date(2026, 1, day), f'{{"FILTER_CNT":{count}}}')
        for i, (name, day, count) in enumerate(rows)
    ]
    history = records(
        "snapshot_id table_name stat_dt stats_json", rows, side="source", seq=1
    )
    outliers_df = run(
        validation.snapshot_count_outliers, {"snapshot_history": history}
    ).drop("side", "stat_dt")
    assert_same_rows(
        outliers_df, [("long", 49, 100, "low"), ("long", 151, 100, "high")]
    )


def test_migration_signoff(run):
    catalog_rows = [
        (1, "actual", "T"),
        (2, "declared", "T"),
        (3, "actual", "OK"),
        (4, "declared", "OK"),
        (5, "actual", "N"),
    ]
    matching_snapshots = records(
        "snapshot_id side",
        [(8, "source"), (9, "target")],
        table_name="DW.OK",
        stat_dt=DAY,
        seq=1,
    )
    tables = {
        "column_catalog": records(
            "entry_id side table_name",
            catalog_rows,
            layer="DW",
            column_name="C",
            data_type="INT",
        ),
        "snapshot_history": SNAPSHOT_INPUTS["snapshot_history"]
        + [row | {"all_cnt": 3} for row in matching_snapshots],
        "step_calls": [
            make_step_call(1, 999, target_table="DW.OK"),
            make_step_call(2, 999, error_no="E", program_id="other"),
        ],
    }
    assert_same_rows(
        run(validation.migration_signoff, tables).drop("layer"),
        [
            ("OK", True, DAY, True, MIDNIGHT, True, True),
            ("T", True, DAY, False, MIDNIGHT, False, False),
            ("N", False, None, None, None, None, False),
        ],
    )


def test_extract_totals(run):
    slips = [("source", DAY, 1, "a", Decimal(5))] * 2 + [
        ("target", DAY, 1, name, Decimal(5)) for name in ("a", "a ")
    ]
    slips += [(side, None, None, None, None) for side in ("source", "target", "other")]
    tables = {
        "slip_extracts": records(
            "side stat_dt member_no merchant_name sales_amount", slips
        )
    }
    expected = [
        (DAY, 2, 2, 1, 1, 1, 2, 10, 10, False),
        (None, 1, 1, 0, 0, 0, 0, None, None, True),
    ]
    assert_same_rows(run(extracts.reconcile_extract_totals, tables), expected)


def test_byte_widths(run):
    slips = [
        {"merchant_name": name}
        for name in (None, "", "a" * 21, "가" * 10, "가" * 10 + "😀")
    ]
    widths = run(legacy_formats.measure_byte_widths, {"slip_extracts": slips}).collect()
    assert (
        len(widths) == 8
        and ("step_calls", "error_no", 200, 0, None, None, 0, 0) in widths
    )
    assert ("slip_extracts", "merchant_name", 20, 3, 22, 63, 2, 1) in widths


def test_base_periods(run):
    expected = [
        ("202402 ", "202402", "20240201", "20240201", "20240229"),
        ("21000231", "210002", "21000231", "21000201", "21000228"),
        ("202613", None, None, None, None),
    ]
    calls = [
        make_step_call(call_seq, 1000, base_date=row[0])
        for call_seq, row in enumerate(expected)
    ] * 2
    assert_same_rows(
        run(legacy_formats.with_base_period, {"step_calls": calls}).drop("call_seq"),
        expected,
    )


SCHEDULER_INPUTS = {
    "job_attributes": records(
        "job_name attr_name attr_value",
        [("A", "INCOND", value) for value in ("B-OK x", "A-OK", "A-OK", "-OK", None)]
        + [
            ("B", "INCOND", " A-OK"),
            ("B", "INCOND", "b-OK"),
            ("B", "MONTH", ""),
            ("C", "month", "1"),
        ]
        + [
            ("A", "CMDLINE", "sh run ok"),
            ("B", "CMDLINE", "sh run idle"),
            ("B", "CMDLINE", "sh run ok 1"),
        ],
    ),
    "control_lines": records(
        "line_id line_text",
        enumerate(
            [
                "pgm_id,use_yn",
                "g/ok.sql,",
                "ok.sql,N",
                "idle.sql,Y",
                "off.sql,N",
                "loose.sql,y",
            ]
        ),
        file_id=1,
        list_type="dw",
    ),
    "step_calls": [
        make_step_call(1, program_id="ok"),
        make_step_call(2, program_id="stray"),
    ],
}


def test_pivot_job_attributes(run):
    assert_same_rows(
        run(schedule.pivot_job_attributes, SCHEDULER_INPUTS).select(
            "job_name", "incond", "month"
        ),
        [("A", "-OK,A-OK,B-OK x", None), ("B", " A-OK,b-OK", ""), ("C", None, None)],
    )


def test_job_dependencies(run):
    expected = [
        ("A", "B", "ok", 1),
        ("A", "A", "self", 2),
        ("B", "A", "ok", 2),
        ("B", "b", "unknown", 1),
    ]
    assert_same_rows(run(schedule.job_dependencies, SCHEDULER_INPUTS), expected)


def test_schedule_catalog_audit(run):
    assert_same_rows(
        run(schedule.schedule_catalog_audit, SCHEDULER_INPUTS),
        [
            ("ok", 2, 1, 2, 1, MIDNIGHT, "ok"),
            ("idle", 1, 1, 1, 0, None, "never_run"),
            ("off", 1, 0, 0, 0, None, "disabled"),
            ("loose", 1, 1, 0, 0, None, "unscheduled"),
            ("stray", 0, 0, 0, 1, MIDNIGHT, "unlisted"),
        ],
    )


def test_scheduled_runs_with_window_spanning_midnight(run):
    schedule_attributes = {
        "CMDLINE": "sh run WCSAA_1",
        "DAYSCAL": "LASTDAY",
        "TIMEFROM": "2300",
        "TIMEUNTIL": " 0100",
    }
    run_starts = [
        "20260131230000",
        "20260201010059",
        "20260201010100",
        "20260228225959",
        "20260401010100",
    ]
    tables = {
        "job_attributes": records(
            "attr_name attr_value", schedule_attributes.items(), job_name="J"
        ),
        "step_calls": [
            make_step_call(call_seq, run_start=start)
            for call_seq, start in enumerate(run_starts * 2)
        ],
    }
    assert_same_rows(
        run(schedule.audit_scheduled_runs, tables).drop(
            "job_name", "program_id", "due_date"
        ),
        [
            (datetime(2026, 1, 31, 23), datetime(2026, 2, 1, 1, 1), 2, "on_time"),
            (
                datetime(2026, 2, 28, 23),
                datetime(2026, 3, 1, 1, 1),
                0,
                "outside_window",
            ),
            (datetime(2026, 3, 31, 23), datetime(2026, 4, 1, 1, 1), 0, "missed"),
        ],
    )
