"""DuckDB reference queries for the catalog jobs."""

from tallyhouse.plans.common_sql import CONTROL_LISTS, LATEST_RUNS, STEPS, trim_sql


def _value(name: str) -> str:
    return f"coalesce(v['{name}'], '')"


def _columns_for_program_type(program_type: str, *names: str) -> str:
    return ", ".join(
        f"if(program_type = '{program_type}', {_value(name)}, NULL) AS {name}"
        for name in names
    )


READ_CONTROL_CSV = f"WITH {CONTROL_LISTS} SELECT * FROM cells"

EXPORT_JOB_CATALOG = f"""
    WITH {CONTROL_LISTS} SELECT line_id, program_type, mid, pgm_id, {_value("job_d")} AS job_d,
        {_columns_for_program_type("dw", "target_table", "job_seq", "temp_table")}, {_columns_for_program_type("dm", "tbl_nm")},
        {_value("cycle")} AS cycle, {_value("use_yn")} AS use_yn
    FROM listed_jobs"""

SELECT_JOBS = f"""
    WITH {CONTROL_LISTS} SELECT * FROM (
        SELECT unnest(
            ['all', program_type || '_all', if(mid = 'bill' OR (mid = 'card' AND program_type = 'dw'), mid, NULL)]
            || list_intersect([pgm_id, mid || '/' || pgm_id],
                              ['AEBPAY_실시간승인수신.sql', 'auth/AEBPAY_실시간승인수신.sql'])) AS selector,
            line_id, program_type, mid, pgm_id
        FROM listed_jobs WHERE enabled)
    WHERE selector IS NOT NULL"""

JOB_LAUNCH_PLAN = f"""
    WITH {CONTROL_LISTS},
    launched AS (
        SELECT *, row_number() OVER (PARTITION BY launch ORDER BY program_type = 'dm', line_id) AS job_no
        FROM (SELECT 'nightly' AS launch, * FROM listed_jobs WHERE enabled
              UNION ALL SELECT 'rerun', * FROM listed_jobs WHERE enabled AND mid = 'bill'))
    SELECT launch, job_no, program_type, line_id, pgm_id, param_name,
        CASE WHEN param_name = 'program_id' THEN program_id
             WHEN param_name = 'standard_date' AND launch = 'rerun' THEN '20260215'
             WHEN param_name = 'standard_date' THEN if(program_type = 'dw', '20260330', {_value("job_d")})
             WHEN param_name = 'table_name' THEN {_value("tbl_nm")}
             WHEN param_name = 'job_seq' AND launch = 'rerun' THEN '7'
             WHEN param_name = 'run_mode' THEN '' ELSE coalesce(v[param_name], '') END AS param_value
    FROM (SELECT *, unnest(['program_id', 'standard_date'] || if(program_type = 'dw',
              ['target_table', 'job_seq', 'temp_table'], ['table_name', 'run_mode'])) AS param_name FROM launched)"""

PARAMETERIZED_QUERY = """
    SELECT 'it''s; -- 점검 01' AS program_id, '20260101' AS standard_date, side, merchant_name,
        count(*) AS slip_count, sum(sales_amount) AS sales_amount
    FROM slip_extracts WHERE stat_dt = DATE '2026-01-01' GROUP BY side, merchant_name"""

JOB_OUTCOME_TOTALS = f"""
    WITH {CONTROL_LISTS}, {STEPS}, {LATEST_RUNS}
    SELECT scope AS program_type, count(line_id) AS total_jobs, count(line_id) AS done_jobs,
        count(line_id) FILTER (complete) AS success_jobs, count(line_id) FILTER (complete IS NOT TRUE) AS failed_jobs,
        count(line_id) FILTER (complete IS NULL) AS missing_jobs
    FROM (VALUES ('dw'), ('dm'), ('all')) scopes(scope)
    LEFT JOIN (FROM listed_jobs WHERE enabled) ON scope IN (program_type, 'all')
    LEFT JOIN latest_runs USING (program_id) GROUP BY scope"""

_TOKEN_PATTERN = (
    r"""(?s)''[^'']*''|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/|::|:[A-Za-z_]\w*|[^\s\pZ;]"""
)

AUDIT_JOB_SCRIPTS = f"""
    WITH {CONTROL_LISTS},
    scripts AS (
        SELECT *, regexp_extract_all(coalesce(script_text, ''), '{_TOKEN_PATTERN}') AS pieces
        FROM job_scripts QUALIFY script_id = max(script_id) OVER (PARTITION BY folder, file_name)),
    scripted AS (
        SELECT line_id, program_type, pgm_id, script_id, unnest(coalesce(pieces, []) || [NULL]) AS piece
        FROM listed_jobs LEFT JOIN scripts ON folder = if(mid = 'bm', '', program_type)
            AND file_name = {trim_sql("regexp_replace(pgm_id, '^[^/]*/', '')")}
        WHERE enabled),
    bound AS (
        SELECT line_id, ':' || param_name AS piece, param_value FROM ({JOB_LAUNCH_PLAN}) WHERE launch = 'nightly'),
    marked AS (
        SELECT *, nullif(regexp_extract(piece, '^:(\\w+)$', 1), '') AS name
        FROM scripted LEFT JOIN bound USING (line_id, piece))
    SELECT line_id, program_type, pgm_id, script_id,
        CASE WHEN script_id IS NULL THEN 'missing'
             WHEN count(*) FILTER (length(piece) = 1 OR name IS NOT NULL) = 0 THEN 'empty'
             WHEN count(name) > count(param_value) THEN 'unbound' ELSE 'ready' END AS status,
        coalesce(string_agg(DISTINCT name, ',' ORDER BY name) FILTER (param_value IS NULL), '') AS unbound_params,
        coalesce(string_agg(DISTINCT name, ',' ORDER BY name) FILTER (param_value = ''), '') AS blank_params
    FROM marked GROUP BY line_id, program_type, pgm_id, script_id"""
