from bisect import bisect_left, bisect_right
from datetime import date, datetime

import pytest

from tallyhouse.plans import monitoring
from tallyhouse.plans.common_sql import STEPS
from tests.support import assert_same_rows, make_step_call, run_sql, write_inputs


def test_back_to_back_runs_are_not_concurrent(spark, tmp_path):
    intervals = [
        ("01230000", "02020000"),
        ("02010000", "02020000"),
        ("02020000", "02030000"),
        ("02025000", "02025000"),
    ]
    calls = [
        make_step_call(n, run_start=f"202601{start}", step_end=f"202601{end}")
        for n, (start, end) in enumerate(intervals)
    ]
    assert_same_rows(
        monitoring.peak_run_concurrency(
            spark, write_inputs(tmp_path, step_calls=calls)
        ),
        [
            (date(2026, 1, 1), 1, 1, datetime(2026, 1, 1, 23)),
            (date(2026, 1, 2), 2, 2, datetime(2026, 1, 2, 1)),
        ],
    )


def test_approx_percentiles_are_observed_durations_within_rank_tolerance(
    spark, data_root, odd_data
):
    reference_sql = f"""WITH {STEPS} SELECT area, strftime(run_start, '%Y%m'), list(step_seconds ORDER BY step_seconds)
        FROM steps WHERE step_seconds >= 0 GROUP BY ALL"""
    for data_dir in (str(data_root / "sf0.1"), odd_data):
        estimates = sorted(
            monitoring.approx_step_percentiles(spark, data_dir).collect()
        )
        for row, (area, month, durations) in zip(
            estimates, sorted(run_sql(data_dir, reference_sql)[1]), strict=True
        ):
            count = len(durations)
            assert row[:4] == (area, month, count, durations[-1])
            for quantile, value in zip((0.5, 0.95, 0.99), row[4:], strict=True):
                min_rank = bisect_left(durations, value) + 1
                max_rank = bisect_right(durations, value)
                tolerance = count / 1000 + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= quantile * count <= max_rank + tolerance
                )


def test_cost_model_fits_linear_data_and_returns_null_for_degenerate_groups(
    spark, tmp_path
):
    points = [
        ("I", 0, 5),
        ("I", 1, 8),
        ("I", 4, 17),
        ("D", 1, 3),
        ("D", 1, 9),
        ("L", 1, 7),
        ("L", 2, 7),
    ]
    calls = [
        make_step_call(
            n,
            rows=million_rows * 10**6,
            dml_kind=dml_kind,
            step_start="20260101000000",
            step_end=f"202601010000{seconds:02}",
        )
        for n, (dml_kind, million_rows, seconds) in enumerate(points)
    ]
    fits = {
        row[1]: row[3:]
        for row in monitoring.step_cost_model(
            spark, write_inputs(tmp_path, step_calls=calls)
        ).collect()
    }
    assert fits == {
        "I": pytest.approx((5, 3, 1)),
        "D": (None, None, None),
        "L": pytest.approx((7, 0, None)),
    }


def test_failure_risk_meets_holdout_auc_and_is_calibrated(spark, data_root):
    runs = monitoring.run_failure_risk(spark, str(data_root / "sf0.1")).collect()
    positive_scores, negative_scores = (
        sorted(run.risk for run in runs if run.had_error is label)
        for label in (True, False)
    )
    concordant_pairs = (
        sum(
            bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk)
            for risk in positive_scores
        )
        / 2
    )
    auc = concordant_pairs / (len(positive_scores) * len(negative_scores))
    assert auc > 0.65
    assert sum(positive_scores + negative_scores) / len(runs) == pytest.approx(
        len(positive_scores) / len(runs), abs=0.02
    )


def test_failure_risk_has_no_label_leakage(spark, tmp_path):
    history = [
        make_step_call(
            n,
            error_no="E" if n % 2 else None,
            program_id=f"W{n % 2}",
            run_start=f"202601010000{n:02}",
        )
        for n in range(40)
    ]

    def score_programs(
        scenario: str, training_calls: list[dict], error_no: str | None
    ) -> dict[str, float]:
        programs = enumerate(["W0", "W1", "MIG_new", ""], start=100)
        holdout_calls = [
            make_step_call(
                n, error_no=error_no, program_id=program, run_start="20260301000000"
            )
            for n, program in programs
        ]
        data_dir = write_inputs(
            tmp_path / scenario, step_calls=training_calls + holdout_calls
        )
        return {
            run.program_id: run.risk
            for run in monitoring.run_failure_risk(spark, data_dir).collect()
        }

    scores = score_programs("succeeding", history, None)
    assert scores == score_programs("failing", history, "E")
    assert 0 < scores["W0"] < scores["MIG_new"] < scores["W1"] < 1
    assert set(score_programs("no_history", [], None).values()) == {0.5}
