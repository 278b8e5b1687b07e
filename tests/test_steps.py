from datetime import datetime

from tallyhouse.operators import steps
from tests.support import assert_same_rows, make_step_call, table


def test_programs_are_classified_by_first_matching_prefix(spark):
    cases = [
        ("mig_x", "DW.A.B", "MG", "MG", "INI", "DW", "A.B"),
        ("AEBxyz1", "DW.A", "IF", "XYZ", "CHG", "XYZ", "DW.A"),
        ("WF_C__st1", "S.A", "STG", "ST", "CHG", "S", "A"),
        ("wf_", ".", "STG", "", "INI", "", ""),
        ("MISAA_1", "A", "DM", "AA", "INI", "ZZ", "A"),
        ("aebé가z", "A", "IF", "É가Z", "CHG", "É가Z", "A"),
        ("wcsbb_1", None, "DW", "BB", "CHG", "ZZ", None),
    ]
    calls = [
        make_step_call(call_seq, program_id=case[0], target_table=case[1])
        for call_seq, case in enumerate(cases)
    ]
    assert_same_rows(
        steps.build_program_catalog(table(spark, "step_calls", calls * 2)),
        [(*case, 1) for case in cases],
    )


def test_calls_are_prepared_or_rejected_with_first_validation_error(spark):
    # The corrupted values are synthetic.
    cases = [
        ({}, None),
        ({"base_date": "202602xx", "row_count": "+000000000012", "step_no": 0}, None),
        ({"base_date": None, "step_end": "20240229235959"}, None),
        ({"program_id": None, "step_no": None}, "key"),
        ({"run_start": "20260229000000", "step_no": 1000}, "time"),
        ({"step_end": "20260101000060"}, "time"),
        ({"step_start": "20260101000000\n"}, "time"),
        ({"step_no": 1000, "row_count": "x"}, "step"),
        ({"row_count": "1234567890123", "base_date": ""}, "count"),
        ({"row_count": ""}, "count"),
        ({"base_date": "202613"}, "month"),
    ]
    calls_df = table(
        spark,
        "step_calls",
        [
            make_step_call(call_seq) | fields
            for call_seq, (fields, _) in enumerate(cases)
        ]
        * 2,
    )
    reasons = [(call_seq, reason) for call_seq, (_, reason) in enumerate(cases)]
    assert_same_rows(
        steps.get_rejected_calls(calls_df).select("call_seq", "reason"),
        [row for row in reasons if row[1]],
    )
    assert_same_rows(
        steps.prepare_steps(calls_df).select("call_seq"),
        [row[:1] for row in reasons if not row[1]],
    )


def test_durations_wrap_at_24_hours_and_ignore_daylight_saving(spark):
    expected_by_end = {
        "20260308033101": (3661, "010101"),
        "20260309033101": (90061, "010101"),
        "20260308022959": (-1, "235959"),
    }
    expected_by_end[None] = (None, "xx")
    calls = [
        make_step_call(call_seq, step_start="20260308023000", step_end=end)
        for call_seq, end in enumerate(expected_by_end)
    ]
    prepared_df = steps.prepare_steps(table(spark, "step_calls", calls))
    start = datetime(2026, 3, 8, 2, 30)
    assert_same_rows(
        prepared_df.select("step_start", "step_seconds", "step_elapsed"),
        [(start, *duration) for duration in expected_by_end.values()],
    )


def test_call_timings_truncate_timestamps_to_seconds(spark):
    timestamps = {
        "called_at": datetime(2026, 1, 1, 23, 59, 59, 900_000),
        "returned_at": datetime(2026, 1, 2, 0, 0, 0, 100),
    }
    timing = steps.call_timings(
        table(spark, "step_calls", [make_step_call(1, 1000, **timestamps)])
    ).first()
    assert (timing.elapsed_seconds, timing.call_date.day) == (1, 2)
    assert (timing.step_code, timing.error_message) == (None, "step")
