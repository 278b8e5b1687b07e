"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from tallyhouse.plans import billing_sql, run_log_sql
from tallyhouse.plans.common_sql import STEPS
from tallyhouse.plans.extracts_sql import compare_totals_sql

STREAM_FLUSH_STEPS = run_log_sql.STEP_DETAIL_BUFFERED

STREAM_RUN_SUMMARY = run_log_sql.RUN_LOG_DIRECT

STREAM_CLOSED_RUNS = (
    f"SELECT * FROM ({run_log_sql.RUN_LOG_STAGED}) WHERE finished = 'Y'"
)

STREAM_BILLING_ROLLUP = billing_sql.BILLING_ROLLUP

STREAM_RECONCILE_TOTALS = compare_totals_sql(
    rows="count(*)", amount="sum(sales_amount)"
)

STREAM_HOURLY_ERRORS = f"""
    WITH {STEPS} SELECT date_trunc('hour', coalesce(step_end, called_at)) AS hour_start, area, count(*) AS calls,
        count(*) FILTER (failed) AS failed_calls,
        count(*) FILTER (called_at > step_end + INTERVAL 1 HOUR) AS late_calls,
        sum(reject_count)::BIGINT AS rejected_rows
    FROM steps GROUP BY ALL"""

STREAM_STALLED_RUNS = f"""
    WITH {STEPS} SELECT call_seq, program_id, run_start, step_no, called_at + INTERVAL 6 HOUR AS deadline
    FROM steps
    QUALIFY NOT is_final AND deadline < coalesce(
        lead(called_at) OVER (PARTITION BY program_id, run_start ORDER BY called_at, call_seq),
        max(called_at) OVER ())"""
