import random
import re
from datetime import date, datetime

import pytest

from tallyhouse.operators import billing as operators
from tallyhouse.operators.billing import ITEM_KEY, STATUS_COLUMNS
from tallyhouse.plans import billing, billing_sql
from tallyhouse.session import settings
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import read_inputs
from tallyhouse.sources.tables import UpsertTable
from tallyhouse.streaming.jobs import stream_billing_rollup
from tests.odd_tables import SENTINEL_DATE, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    executed_plans,
    get_join_strategies,
    run_sql,
    stop_at_commit,
    write_inputs,
)

JAN, FEB, MAR = (date(2026, month, 15) for month in (1, 2, 3))
ACTIVE_BILL_FIELDS = {
    "detail_code": "00",
    "deleted": 0,
    "bill_code": "00",
    "loaded_at": datetime(2026, 1, 1),
}


def test_rollup_status_for_typical_items(spark, tmp_path):
    # Each case is (product code, lines as (installment_no, month_count, paid, due_date), expected status).
    cases = [
        ("101", [(0, 0, 1, JAN)], (0, 1, "A")),
        ("201", [(1, 2, 1, JAN), (2, 2, 1, FEB)], (2, 1, "A")),
        ("701", [(1, 1, 1, JAN), (2, 1, 0, MAR)], (1, 1, "A")),
        ("801", [(1, 3, 0, MAR)], (0, 0, "Z")),
        ("101", [(1, 3, 0, MAR)], (1, 0, "Z")),
        ("101", [(0, 0, None, JAN)], (0, None, "A")),
    ]
    lines = [
        ACTIVE_BILL_FIELDS
        | {
            "bill_no": 1,
            "product_code": product,
            "mgmt_no": mgmt_no,
            "last_receipt_date": SENTINEL_DATE,
            "hold_code": "A",
        }
        | dict(
            zip(
                ["installment_no", "month_count", "paid", "due_date"], line, strict=True
            )
        )
        for mgmt_no, (product, item_lines, _) in enumerate(cases)
        for line in item_lines
    ]
    header = {
        "bill_no": 1,
        "last_due_date": date(2026, 2, 28),
        "last_receipt_date": date(2026, 2, 28),
    }
    data_dir = write_inputs(
        tmp_path, bill_lines=lines, bill_headers=[header], credit_items=lines
    )
    result = billing.billing_rollup(spark, data_dir).select(
        "mgmt_no", "last_installment", "fully_paid", "hold_code"
    )
    assert_same_rows(
        result, [(mgmt_no, *status) for mgmt_no, (_, _, status) in enumerate(cases)]
    )


def test_preaggregated_headers_match_row_level_join(spark, tmp_path):
    rng = random.Random(7)
    dates = [None, SENTINEL_DATE, JAN, FEB, MAR]
    headers = [
        {
            "bill_no": rng.randrange(200),
            "last_due_date": rng.choice(dates),
            "last_receipt_date": rng.choice(dates),
        }
        for _ in range(500)
    ]
    lines = [
        ACTIVE_BILL_FIELDS
        | {
            "bill_no": rng.randrange(200),
            "product_code": rng.choice("12"),
            "mgmt_no": rng.randrange(8),
        }
        | {
            "installment_no": rng.choice([None, -1, 0, 2]),
            "month_count": rng.choice([None, 0, 1, 2, 3]),
        }
        | {
            "paid": rng.choice([None, 0, 1, 1]),
            "hold_code": rng.choice([None, "A", "z"]),
        }
        | {"due_date": rng.choice(dates), "last_receipt_date": rng.choice(dates[:3])}
        for _ in range(5_000)
    ]
    data_dir = write_inputs(
        tmp_path, bill_lines=lines, bill_headers=headers, credit_items=lines
    )
    assert_matches_sql(
        billing.billing_rollup(spark, data_dir), data_dir, billing_sql.BILLING_ROLLUP
    )


def test_rerun_overwrites_status_table(spark, small_data, tmp_path):
    first_run_rows = billing.billing_rollup(spark, small_data, str(tmp_path)).collect()
    billing.billing_rollup(spark, small_data, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bill_item_status")), first_run_rows
    )


def test_refresh_recovers_from_failure_and_is_idempotent(spark, small_data, tmp_path):
    table = UpsertTable(Folder(spark, tmp_path / "bill_item_totals"), ITEM_KEY)
    with stop_at_commit("bill_item_totals", 1):
        billing.billing_rollup_refresh(spark, small_data, str(tmp_path))
    assert table.batches() == [0] and table.read().count() > 0

    resumed_df = billing.billing_rollup_refresh(spark, small_data, str(tmp_path))
    assert_matches_sql(resumed_df, small_data, billing_sql.BILLING_ROLLUP_REFRESH)
    rerun_df = billing.billing_rollup_refresh(spark, small_data, str(tmp_path))
    assert_matches_sql(
        rerun_df.select(*ITEM_KEY, *STATUS_COLUMNS),
        small_data,
        billing_sql.BILLING_ROLLUP,
    )
    assert_same_rows(rerun_df.select("action").distinct(), [("unchanged",)])


def test_refresh_includes_late_arriving_lines_with_equal_or_older_timestamps(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    lines = tables["bill_lines"]
    max_loaded_at = max(line["loaded_at"] for line in tables["bill_lines"])
    initial_lines = [line for line in lines[::2] if line["loaded_at"] < max_loaded_at]
    for run_index, available_lines in enumerate([initial_lines, lines, lines]):
        data_dir = write_inputs(
            tmp_path / str(run_index), **tables | {"bill_lines": available_lines}
        )
        refreshed_df = billing.billing_rollup_refresh(spark, data_dir, str(tmp_path))
        assert_matches_sql(
            refreshed_df.drop("action"), data_dir, billing_sql.BILLING_ROLLUP
        )
    assert_same_rows(refreshed_df.select("action").distinct(), [("unchanged",)])
    with pytest.raises(ValueError, match="disappeared"):
        billing.billing_rollup_refresh(spark, str(tmp_path / "0"), str(tmp_path))


@pytest.mark.parametrize("job", [billing.billing_rollup_refresh, stream_billing_rollup])
def test_upsert_ranks_only_affected_items(spark, small_data, tmp_path, job):
    with executed_plans(spark) as plans:
        for _ in range(2):
            job(spark, small_data, str(tmp_path))
    window_subplans = [
        subplan
        for plan in plans
        for subplan in re.findall(r"(?s)- WindowGroupLimit(.*?)Scan", plan)
    ]
    assert window_subplans and all("LeftSemi" in subplan for subplan in window_subplans)


def test_flag_billing_lines_uses_shuffled_hash_joins(spark, odd_data):
    with executed_plans(spark) as plans:
        assert_matches_sql(
            billing.flag_billing_lines(spark, odd_data),
            odd_data,
            billing_sql.FLAG_BILLING_LINES,
        )
    assert get_join_strategies(plans, "bill_no") == {"ShuffledHashJoin"}


def test_billing_line_disposition_uses_shuffled_hash_joins(spark, odd_data):
    with executed_plans(spark) as plans:
        result = billing.billing_line_disposition(spark, odd_data)
        assert_matches_sql(result, odd_data, billing_sql.BILLING_LINE_DISPOSITION)
    assert get_join_strategies(plans, "bill_no") == {"ShuffledHashJoin"}


def test_bill_lines_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        inputs = read_inputs(
            spark, small_data, "bill_lines", "bill_headers", "credit_items"
        )
        plan = get_executed_plan(operators.billing_rollup(*inputs))
    (scan,) = (line for line in plan.splitlines() if "bill_lines" in line)
    assert (
        "EqualTo(detail_code,00)" in scan
        and "EqualTo(deleted,0)" in scan
        and "amount" not in scan
    )


def test_approx_distinct_counts_are_within_tolerance(
    spark, data_root, odd_data, tmp_path
):
    exact_counts_sql = """
        SELECT coalesce(due_month, 'all'), count(*), count(DISTINCT member_no),
            count(DISTINCT (bill_no, product_code, mgmt_no))
        FROM (SELECT *, coalesce(strftime(due_date, '%Y%m'), 'none') AS due_month FROM bill_lines)
        GROUP BY ROLLUP (due_month)"""
    for data_dir in (str(data_root / "sf0.1"), odd_data, write_inputs(tmp_path)):
        estimates = sorted(billing.approx_profile_distinct(spark, data_dir).collect())
        for estimate, expected in zip(
            estimates, sorted(run_sql(data_dir, exact_counts_sql)[1]), strict=True
        ):
            assert estimate[:2] == expected[:2]
            assert all(
                abs(estimate[index] - expected[index]) <= max(2, 0.03 * expected[index])
                for index in (2, 3)
            )
