"""DuckDB reference queries for the scheduler jobs, using recursive CTEs to traverse the dependency graph."""

from tallyhouse.plans.common_sql import (
    CONTROL_LISTS,
    LATEST_RUNS,
    STEPS,
    trim_sql,
    word,
)

_GRAPH = f"""
    jobs AS (SELECT DISTINCT job_name FROM job_attributes),
    launches AS (
        SELECT DISTINCT job_name, {word("attr_value", 3)} AS program_id
        FROM job_attributes WHERE attr_name = 'CMDLINE'),
    stated AS (
        SELECT DISTINCT job_name, first_word[:-4] AS awaited_job
        FROM (SELECT job_name, {word("attr_value", 1)} AS first_word FROM job_attributes WHERE attr_name = 'INCOND')
        WHERE ends_with(first_word, '-OK') AND length(first_word) > 3),
    waits AS (FROM stated WHERE awaited_job IN (FROM jobs))"""

_BLOCKED = """
    upstream AS (
        FROM waits
        UNION SELECT u.job_name, w.awaited_job FROM upstream u JOIN waits w ON w.job_name = u.awaited_job),
    blocked_jobs AS (
        SELECT job_name FROM upstream
        WHERE awaited_job IN (SELECT job_name FROM upstream WHERE job_name = awaited_job)),
    free_waits AS (FROM waits WHERE job_name NOT IN (FROM blocked_jobs))"""

_ATTRIBUTES = ", ".join(
    f"string_agg(attr_value, ',' ORDER BY attr_value) FILTER (attr_name = '{name.upper()}') AS {name}"
    for name in (
        "cmdline",
        "dayscal",
        "description",
        "incond",
        "month",
        "timefrom",
        "timeuntil",
    )
)

PIVOT_JOB_ATTRIBUTES = f"""
    SELECT application, job_group, job_name, {_ATTRIBUTES} FROM (SELECT DISTINCT * FROM job_attributes) GROUP BY ALL"""

JOB_DEPENDENCIES = f"""
    WITH {_GRAPH} SELECT *,
        CASE WHEN job_name = awaited_job THEN 'self' WHEN awaited_job IN (FROM jobs) THEN 'ok'
             ELSE 'unknown' END AS status,
        count(*) OVER (PARTITION BY awaited_job) AS waiting_jobs
    FROM stated"""

JOB_DEPENDENCY_LEVELS = f"""
    WITH RECURSIVE {_GRAPH}, {_BLOCKED},
    depths AS (
        SELECT job_name, 0::BIGINT AS depth FROM jobs WHERE job_name NOT IN (FROM blocked_jobs)
        UNION SELECT w.job_name, depth + 1 FROM depths d JOIN free_waits w ON w.awaited_job = d.job_name)
    SELECT job_name, (SELECT count(*) FROM waits w WHERE w.job_name = j.job_name) AS awaited_count,
        max(depth) AS wave, max(depth) IS NULL AS blocked
    FROM jobs j LEFT JOIN depths USING (job_name) GROUP BY j.job_name"""

JOB_MIGRATION_GROUPS = f"""
    WITH RECURSIVE {_GRAPH},
    links AS (FROM waits UNION SELECT awaited_job, job_name FROM waits),
    reached AS (
        SELECT job_name, job_name AS origin FROM jobs
        UNION SELECT l.job_name, origin FROM reached r JOIN links l ON l.awaited_job = r.job_name
        WHERE origin < l.job_name)
    SELECT job_name, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY job_name"""

JOB_CRITICAL_PATH = f"""
    WITH RECURSIVE {STEPS}, {LATEST_RUNS}, {_GRAPH}, {_BLOCKED},
    own AS (
        SELECT job_name, greatest(max(date_diff('second', run_start, latest_end)), 0) AS own_seconds
        FROM jobs LEFT JOIN launches USING (job_name) LEFT JOIN latest_runs USING (program_id)
        WHERE job_name NOT IN (FROM blocked_jobs) GROUP BY ALL),
    paths AS (
        SELECT job_name, own_seconds AS seconds FROM own
        UNION SELECT w.job_name, seconds + own_seconds
        FROM paths p JOIN free_waits w ON w.awaited_job = p.job_name JOIN own o ON o.job_name = w.job_name),
    finishes AS (SELECT job_name AS awaited_job, max(seconds) AS finish FROM paths GROUP BY ALL)
    SELECT job_name, own_seconds, coalesce(max(finish), 0) AS start_seconds,
        start_seconds + own_seconds AS finish_seconds,
        first(awaited_job ORDER BY finish DESC, awaited_job) AS critical_job
    FROM own LEFT JOIN free_waits USING (job_name) LEFT JOIN finishes USING (awaited_job)
    GROUP BY job_name, own_seconds"""

FAILED_JOB_IMPACT = f"""
    WITH RECURSIVE {STEPS}, {LATEST_RUNS}, {_GRAPH},
    reached(job_name, hops, cause_job) USING KEY (job_name) AS (
        SELECT DISTINCT job_name, 0::BIGINT, job_name FROM launches JOIN latest_runs USING (program_id) WHERE failed
        UNION ALL
        SELECT w.job_name, min(hops) + 1, min(cause_job) FROM reached r JOIN waits w ON w.awaited_job = r.job_name
        WHERE w.job_name NOT IN (SELECT job_name FROM recurring.reached) GROUP BY w.job_name)
    SELECT * FROM reached"""

SCHEDULE_CATALOG_AUDIT = f"""
    WITH {CONTROL_LISTS}, {STEPS}, {_GRAPH}
    SELECT program_id, count(enabled) AS listed_count, count(*) FILTER (enabled) AS enabled_count,
        count(job_name) AS scheduled_jobs, count(run_start) AS runs, max(run_start) AS last_run_start,
        CASE 0 WHEN listed_count THEN 'unlisted' WHEN enabled_count THEN 'disabled'
               WHEN scheduled_jobs THEN 'unscheduled' WHEN runs THEN 'never_run' ELSE 'ok' END AS status
    FROM (SELECT program_id, enabled FROM listed_jobs UNION ALL BY NAME FROM launches
          UNION ALL BY NAME SELECT program_id, run_start FROM last_steps)
    WHERE program_id <> '' GROUP BY program_id"""


def _min_attribute_sql(attr_name: str) -> str:
    return (
        f"min(nullif({trim_sql('attr_value')}, '')) FILTER (attr_name = '{attr_name}')"
    )


def _time_attribute_sql(attr_name: str, default: str) -> str:
    is_valid_time = f"regexp_full_match({_min_attribute_sql(attr_name)}, '([01][0-9]|2[0-3])[0-5][0-9]')"
    return f"strptime(if({is_valid_time}, {_min_attribute_sql(attr_name)}, '{default}'), '%H%M')::TIME"


AUDIT_SCHEDULED_RUNS = f"""
    WITH {_GRAPH}, {STEPS},
    timetables AS (
        SELECT job_name, {_min_attribute_sql("DAYSCAL")} AS calendar, string_split({_min_attribute_sql("MONTH")}, ',') AS items,
            {_time_attribute_sql("TIMEFROM", "0000")} AS opens, {_time_attribute_sql("TIMEUNTIL", "2359")} AS closes
        FROM job_attributes GROUP BY job_name),
    due AS (
        SELECT job_name, program_id, due_date, due_date + opens AS window_start,
            due_date + if(closes < opens, 1, 0) + closes + INTERVAL 1 MINUTE AS window_end
        FROM (SELECT *, DATE '2026-01-01' + unnest(range(90))::INT AS due_date FROM timetables)
        JOIN launches USING (job_name)
        WHERE program_id IS NOT NULL
            AND CASE calendar WHEN 'EVERYDAY' THEN true WHEN 'BANKDAY' THEN isodow(due_date) <= 5
                WHEN 'FIRSTDAY' THEN day(due_date) = 1 WHEN 'LASTDAY' THEN day(due_date + 1) = 1 END
            AND (items IS NULL OR len(list_filter(items, lambda item: regexp_full_match(item, '[0-9]+(-[0-9]+)?')
                AND month(due_date) BETWEEN try_cast(split_part(item, '-', 1) AS DOUBLE)
                    AND try_cast(split_part(item, '-', -1) AS DOUBLE))) > 0))
    SELECT due.*, count(*) FILTER (run_start >= window_start AND run_start < window_end) AS runs_in_window,
        CASE WHEN runs_in_window > 0 THEN 'on_time' WHEN bool_or(run_start::DATE = due_date) THEN 'outside_window'
             ELSE 'missed' END AS status
    FROM due LEFT JOIN last_steps USING (program_id)
    GROUP BY job_name, due.program_id, due_date, window_start, window_end"""
