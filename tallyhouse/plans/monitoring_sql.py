"""DuckDB reference queries for the monitoring jobs."""

from tallyhouse.plans.common_sql import STEPS

DAILY_LOAD_SUMMARY = f"""
    WITH {STEPS} SELECT run_start::DATE AS run_date, area, count(*) FILTER (call_no = 1) AS runs,
        count(DISTINCT program_id) AS programs,
        count(*) FILTER (call_no = call_count AND call_no > 1 AND step_no >= 998) AS finished_runs,
        count(*) FILTER (call_no = call_count AND failed) AS failed_runs,
        count(*) FILTER (call_no = call_count AND had_error AND NOT failed) AS hidden_error_runs,
        sum(insert_count)::BIGINT AS insert_count, sum(delete_count)::BIGINT AS delete_count,
        sum(read_count)::BIGINT AS read_count, sum(reject_count)::BIGINT AS reject_count
    FROM steps GROUP BY ALL"""

STALLED_RUNS = f"""
    WITH {STEPS} SELECT program_id, run_start, call_count, step_no, step_name, last_seen,
        date_sub('hour', last_seen, TIMESTAMP '2026-04-01') AS silent_hours,
        EXISTS (FROM last_steps n WHERE n.program_id = l.program_id AND n.run_start > l.run_start) AS superseded
    FROM last_steps l JOIN (
        SELECT program_id, run_start, max(called_at) AS last_seen FROM steps GROUP BY ALL HAVING max(step_no) < 998
    ) USING (program_id, run_start)
    WHERE NOT failed AND last_seen < TIMESTAMP '2026-03-31'"""

FAILED_RUN_RECOVERY = f"""
    WITH {STEPS},
    runs AS (
        SELECT program_id, run_start, f.base_date, l.error_no, l.failed, l.complete
        FROM last_steps l JOIN (FROM steps WHERE call_no = 1) f USING (program_id, run_start))
    SELECT f.program_id, f.run_start, f.base_date, f.error_no, c.run_start AS recovered_start,
        date_diff('second', f.run_start, c.run_start) AS wait_seconds
    FROM (FROM runs WHERE failed) f ASOF LEFT JOIN (FROM runs WHERE complete) c
        ON c.program_id = f.program_id AND c.base_date = f.base_date AND f.run_start < c.run_start"""

SLOWEST_STEPS = f"""
    WITH {STEPS} SELECT area, strftime(run_start, '%Y%m') AS run_month,
        row_number() OVER (PARTITION BY area, run_month ORDER BY step_seconds DESC, call_seq) AS place,
        call_seq, program_id, step_no, step_name, step_seconds
    FROM steps WHERE step_seconds >= 0 QUALIFY place <= 10"""

PEAK_RUN_CONCURRENCY = f"""
    WITH {STEPS},
    spans AS (SELECT run_start, latest_end FROM last_steps WHERE latest_end > run_start),
    counted AS (
        SELECT moment, started, count(*) AS active
        FROM (SELECT run_start AS moment, count(*) AS started FROM spans GROUP BY ALL)
        JOIN spans ON run_start <= moment AND moment < latest_end GROUP BY ALL)
    SELECT moment::DATE AS run_date, sum(started)::BIGINT AS runs_started, max(active) AS peak_runs,
        first(moment ORDER BY active DESC, moment) AS peak_at
    FROM counted GROUP BY ALL"""

LOG_OVERHEAD = f"""
    WITH {STEPS} SELECT run_start::DATE AS run_date, area, count(*) FILTER (slowest) AS runs, count(*) AS calls,
        sum(waited) AS waited_seconds, sum(if(slowest, 0, waited)) AS avoidable_seconds
    FROM (SELECT *, date_diff('microsecond', called_at, returned_at) * 0.000001 AS waited,
              row_number() OVER (PARTITION BY program_id, run_start ORDER BY waited DESC) = 1 AS slowest
          FROM steps WHERE waited >= 0)
    GROUP BY ALL"""

STEP_COST_MODEL = f"""
    WITH {STEPS} SELECT area, dml_kind, count(*) AS step_count,
        if(count(DISTINCT row_count) > 1, regr_intercept(step_seconds, row_count / 1e6), NULL) AS overhead_seconds,
        if(count(DISTINCT row_count) > 1, regr_slope(step_seconds, row_count / 1e6), NULL) AS seconds_per_million,
        if(count(DISTINCT row_count) > 1 AND count(DISTINCT step_seconds) > 1,
            regr_r2(step_seconds, row_count / 1e6), NULL) AS r_squared
    FROM steps
    WHERE NOT failed AND dml_kind IN ('I', 'D', 'L', 'R') AND row_count >= 0 AND step_seconds BETWEEN 0 AND 86399
    GROUP BY area, dml_kind"""
