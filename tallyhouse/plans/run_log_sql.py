"""DuckDB reference queries for the run log jobs."""

from tallyhouse.plans.common_sql import STEPS

_COUNTERS = ("insert_count", "delete_count", "read_count", "reject_count")
_TOTAL = " + ".join(_COUNTERS)
_SUMS = ", ".join(f"sum({name})::BIGINT AS {name}" for name in _COUNTERS)
_MAX_AGGREGATES = """max(step_end) AS run_end, max(run_elapsed) AS run_elapsed, max(result_code) AS result_code,
    max(error_no) AS error_no, max(error_text) AS error_text"""
_SUMMARY = f"""area, subject, load_kind, program_id, schema_name, table_name, base_date, step_code, run_start,
    run_end, run_elapsed, round_no, {", ".join(_COUNTERS)}, finished, result_code, error_no, error_text"""
_DIMENSIONS = (
    "area",
    "subject",
    "load_kind",
    "schema_name",
    "table_name",
    "base_date",
    "round_no",
)
_ACTION = "CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action"


def _ordered_aggregates_sql(
    agg_func: str, columns: tuple[str, ...], order_by: str
) -> str:
    return ", ".join(
        f"{agg_func}({name} ORDER BY {order_by}) AS {name}" for name in columns
    )


def _direct_summary_sql(order_by: str) -> str:
    return f"""
        SELECT program_id, run_start, {_ordered_aggregates_sql("first", _DIMENSIONS, order_by)}, {_SUMS}, {_ACTION},
            {_ordered_aggregates_sql("last", ("step_code", "run_elapsed", "result_code", "error_no"), order_by)},
            last(step_end ORDER BY {order_by}) AS run_end, min(call_seq) AS first_call, max(call_seq) AS last_call,
            if(last(step_no ORDER BY {order_by}) >= 998 AND count(*) > 1, 'Y', 'N') AS finished,
            coalesce(last(error_text ORDER BY {order_by}), if(count(*) = 1, ' ', '')) AS error_text
        FROM steps GROUP BY program_id, run_start"""


def _buffered_summary_sql(group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, {_ordered_aggregates_sql("first", _DIMENSIONS, "call_seq")}, {_SUMS}, {_MAX_AGGREGATES},
            max(step_code) AS step_code, 'Y' AS finished
        FROM steps GROUP BY {group_keys}"""


_OPEN_TOTALS = ", ".join(
    f"(any_value(o.{name}) + coalesce(sum(e.{name}), 0))::BIGINT AS {name}"
    for name in _COUNTERS
)
_STAGED = f"""
    SELECT w.call_seq, {", ".join(f"o.{name}" for name in _DIMENSIONS)}, w.program_id, w.run_start, w.step_code,
        w.step_end AS run_end, w.run_elapsed, if(w.is_final, 'Y', 'N') AS finished, w.result_code, w.error_no,
        coalesce(w.error_text, if(w.call_no = 1, ' ', '')) AS error_text,
        {", ".join(f"t.{name} + if(o.call_seq = w.call_seq, 0, w.{name}) AS {name}" for name in _COUNTERS)}
    FROM steps w
    JOIN steps o ON o.program_id = w.program_id AND o.run_start = w.run_start
        AND o.call_no = if(w.is_final, greatest(w.call_no - 1, 1), w.call_no)
    JOIN (SELECT o.call_seq, {_OPEN_TOTALS}
          FROM steps o LEFT JOIN steps e ON e.program_id = o.program_id AND e.run_start = o.run_start
              AND e.call_seq < o.call_seq AND e.step_no < o.step_no
          GROUP BY o.call_seq) t ON t.call_seq = o.call_seq
    WHERE if(w.is_final, w.call_no = 1 OR NOT o.is_final, w.call_no = w.call_count)"""

RUN_LOG_DIRECT = (
    f"WITH {STEPS} SELECT {_SUMMARY} FROM ({_direct_summary_sql('call_seq')})"
)

RUN_SUMMARY = f"WITH {STEPS} SELECT {_SUMMARY}, first_call, last_call FROM ({_direct_summary_sql('call_seq')})"

RUN_LOG_STAGED = f"WITH {STEPS} SELECT call_seq, {_SUMMARY} FROM ({_STAGED})"

RUN_LOG_BUFFERED = f"WITH {STEPS} SELECT {_SUMMARY} FROM ({_buffered_summary_sql('program_id, run_start')})"

UPDATE_RUN_LOG = f"WITH {STEPS} SELECT {_SUMMARY}, action FROM ({_direct_summary_sql('is_new, call_seq')})"

MERGE_RUN_LOG = f"""
    WITH {STEPS} SELECT {_SUMMARY}, action FROM (
        SELECT program_id, run_start, {_ordered_aggregates_sql("first", (*_DIMENSIONS, "step_code", "finished"), "is_new")},
            {_ordered_aggregates_sql("last", ("run_end", "run_elapsed", "result_code", "error_no", "error_text"), "is_new")},
            {_SUMS}, {_ACTION}
        FROM ({_buffered_summary_sql("program_id, run_start, is_new")}) GROUP BY program_id, run_start)"""

_LAST_CALL_PER_BATCH = """SELECT * FROM steps
    QUALIFY call_seq = max(call_seq) OVER (PARTITION BY program_id, run_start, is_new)"""

MARK_KNOWN_RUNS = f"""
    WITH {STEPS} SELECT n.call_seq, program_id, run_start,
        CASE WHEN e.is_final THEN 'recorded' WHEN NOT e.is_final THEN 'open' ELSE 'new' END AS run_state
    FROM steps n LEFT JOIN (FROM ({_LAST_CALL_PER_BATCH}) WHERE NOT is_new) e USING (program_id, run_start)
    WHERE n.is_new"""

REPLACE_OPEN_RUNS = f"""
    WITH {STEPS} SELECT program_id, run_start, call_seq, step_no, step_end,
        CASE WHEN NOT is_new THEN 'kept' WHEN NOT lag(is_final) OVER run THEN 'replaced' ELSE 'inserted' END AS action
    FROM ({_LAST_CALL_PER_BATCH}) WINDOW run AS (PARTITION BY program_id, run_start ORDER BY is_new)
    QUALIFY lead(call_seq) OVER run IS NULL AND NOT is_final"""

RUN_LOG_VERSION_DIFF = f"""
    WITH {STEPS} SELECT program_id, run_start,
        d.result_code AS direct_result, s.result_code AS staged_result, b.result_code AS buffered_result,
        d.finished AS direct_finished, s.finished AS staged_finished, b.finished AS buffered_finished,
        d.total AS direct_total, s.total AS staged_total, b.total AS buffered_total, staged_rows
    FROM (SELECT *, {_TOTAL} AS total FROM ({_direct_summary_sql("call_seq")})) d
    JOIN (SELECT *, {_TOTAL} AS total FROM ({_buffered_summary_sql("program_id, run_start")})) b USING (program_id, run_start)
    JOIN (SELECT *, {_TOTAL} AS total, count(*) OVER run AS staged_rows FROM ({_STAGED})
          WINDOW run AS (PARTITION BY program_id, run_start)
          QUALIFY call_seq = max(call_seq) OVER run) s USING (program_id, run_start)
    WHERE staged_rows > 1 OR (d.result_code, d.finished, d.total) <> (s.result_code, s.finished, s.total)
        OR (d.result_code, d.finished, d.total) <> (b.result_code, b.finished, b.total)"""

REJECT_STEPS = f"WITH {STEPS} SELECT call_seq, program_id, run_start, reason FROM calls WHERE reason IS NOT NULL"

CLASSIFY_PROGRAMS = f"""
    WITH {STEPS} SELECT program_id, target_table, area, subject, load_kind, schema_name, table_name, count(*) AS calls
    FROM classified WHERE program_id IS NOT NULL GROUP BY ALL"""

PREPARE_STEPS = f"""
    WITH {STEPS} SELECT call_seq, area, subject, load_kind, program_id, schema_name, table_name, step_name, base_date,
        step_code, round_no, run_start, step_start, step_end, step_seconds, step_elapsed, run_elapsed,
        {", ".join(_COUNTERS)}, result_code, error_no, error_text, is_final
    FROM steps"""

_DETAIL_BASE_COLUMNS = "call_seq, area, program_id, step_name, base_date, step_code, run_start, step_start, step_end"

STEP_DETAIL_DIRECT = f"""
    WITH {STEPS} SELECT {_DETAIL_BASE_COLUMNS}, if(call_no = 1, run_elapsed, step_elapsed) AS step_elapsed,
        coalesce(row_count, 0) AS row_count, result_code, error_no, coalesce(error_text, ' ') AS error_text
    FROM steps"""

UNNEST_STEPS = f"""
    WITH {STEPS} SELECT {_DETAIL_BASE_COLUMNS}, step_elapsed, {_TOTAL} AS row_count, result_code, error_no, error_text,
        call_no - 1 AS buffer_pos
    FROM steps"""

STEP_DETAIL_BUFFERED = f"SELECT * EXCLUDE buffer_pos FROM ({UNNEST_STEPS})"

FLUSH_ROLLUP = f"""
    WITH {STEPS} SELECT {_SUMMARY.replace("finished, ", "")} FROM (
        SELECT program_id, run_start, step_code, {", ".join(_DIMENSIONS)}, {_SUMS}, {_MAX_AGGREGATES}
        FROM steps GROUP BY ALL)"""

CALL_TIMINGS = f"""
    WITH {STEPS} SELECT call_seq, 'sp_log' AS procedure_name, called_at AS started_at, returned_at AS ended_at,
        date_diff('second', date_trunc('second', called_at), date_trunc('second', returned_at)) AS elapsed_seconds,
        program_id, CASE WHEN step_no BETWEEN 0 AND 999 THEN lpad(step_no::VARCHAR, 3, '0') END AS step_code,
        coalesce(reason, ' ') AS error_message, coalesce(returned_at, called_at)::DATE AS call_date
    FROM calls"""

WRITE_PARTITIONED_LOG = f"""
    WITH {STEPS} SELECT run_start::DATE AS run_date, count(*) AS detail_rows, count(*) FILTER (call_no = 1) AS runs,
        count(*) FILTER (failed) AS failed_rows, sum(coalesce(row_count, 0))::BIGINT AS row_total,
        min(program_id) AS first_program, max(program_id) AS last_program
    FROM steps GROUP BY ALL"""

RETAIN_RECENT = f"""
    WITH {STEPS} SELECT call_seq, program_id, run_start, run_start::DATE AS run_date,
        DATE '2026-03-31' - run_start::DATE AS age_days
    FROM steps WHERE run_start >= TIMESTAMP '2024-03-31'"""

MAINTAIN_RUN_LOG = f"""
    WITH {STEPS},
    stored AS (
        SELECT 'summary' AS log_table, run_start::DATE AS run_date, program_id, result_code, {_TOTAL} AS moved
        FROM ({UPDATE_RUN_LOG})
        UNION ALL SELECT 'detail', run_start::DATE, program_id, result_code, coalesce(row_count, 0) FROM steps),
    dates AS (
        SELECT run_start::DATE AS run_date, if(min(is_new), 'added', if(max(is_new), 'changed', 'kept')) AS action
        FROM steps GROUP BY ALL)
    SELECT log_table, run_date, count(*) AS stored_rows, count(DISTINCT program_id) AS programs,
        count(*) FILTER (result_code = '99') AS failed_rows, sum(moved)::BIGINT AS row_total, action
    FROM stored JOIN dates USING (run_date) WHERE run_date >= DATE '2024-03-31' GROUP BY ALL"""
