"""DuckDB SQL fragments shared by the reference query modules."""


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def word(expr: str, position: int) -> str:
    return rf"regexp_split_to_array({trim_sql(expr)}, '[\t-\r\x85\pZ]+')[{position}]"


def parse_timestamp_sql(expr: str, fmt: str = "%Y%m%d%H%M%S") -> str:
    """Build SQL that parses a timestamp, returning NULL for year 0000 or values that do not round-trip through ``fmt``."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {expr} AND NOT starts_with({expr}, '0000') THEN {parsed} END"


def _elapsed_time_sql(start: str, end: str) -> str:
    elapsed_mod_day = f"to_seconds(date_diff('second', {start}, {end}) % 86400)"
    return f"coalesce(strftime(TIMESTAMP '2000-01-01' + {elapsed_mod_day}, '%H%M%S'), 'xx')"


_HAS_INVALID_TIMESTAMP = " OR ".join(
    f"({name} IS NOT NULL AND {parse_timestamp_sql(name)} IS NULL)"
    for name in ("run_start", "step_start", "step_end")
)

# CTEs for the deduplicated calls with their rejection reason, the step records, and each run's last step.
STEPS = f"""
    calls AS (
        SELECT DISTINCT *,
            CASE WHEN program_id IS NULL OR run_start IS NULL THEN 'key'
                 WHEN {_HAS_INVALID_TIMESTAMP} THEN 'time'
                 WHEN coalesce(step_no, -1) NOT BETWEEN 0 AND 999 THEN 'step'
                 WHEN NOT regexp_full_match(row_count, '[+-]?[0-9]{{1,12}}') THEN 'count'
                 WHEN base_date IS NOT NULL AND {parse_timestamp_sql("left(base_date, 6)", "%Y%m")} IS NULL THEN 'month'
            END AS reason
        FROM step_calls),
    areas AS (
        SELECT *, CASE WHEN starts_with(upper(program_id), 'MIG_') THEN 'MG'
                       WHEN starts_with(upper(program_id), 'AEB') THEN 'IF'
                       WHEN starts_with(upper(program_id), 'WF_') THEN 'STG'
                       WHEN starts_with(upper(program_id), 'M') THEN 'DM' ELSE 'DW' END AS area
        FROM calls),
    classified AS (
        SELECT *,
            CASE area WHEN 'MG' THEN 'MG' WHEN 'IF' THEN upper(program_id[4:6])
                      WHEN 'STG' THEN upper(program_id[7:8]) ELSE upper(program_id[4:5]) END AS subject,
            CASE area WHEN 'MG' THEN 'INI' WHEN 'IF' THEN 'CHG'
                      WHEN 'STG' THEN if(upper(program_id[4]) = 'C', 'CHG', 'INI')
                      ELSE if(upper(program_id[2]) = 'I', 'INI', 'CHG') END AS load_kind,
            CASE WHEN area = 'IF' THEN subject WHEN contains(target_table, '.') THEN split_part(target_table, '.', 1)
                 ELSE 'ZZ' END AS schema_name,
            if(area = 'IF', target_table, regexp_replace(target_table, '^[^.]*[.]', '')) AS table_name
        FROM areas),
    typed AS (
        SELECT * REPLACE ({parse_timestamp_sql("run_start")} AS run_start, {parse_timestamp_sql("step_start")} AS step_start,
                {parse_timestamp_sql("step_end")} AS step_end, try_cast(row_count AS BIGINT) AS row_count,
                coalesce(round_no, ' ') AS round_no, coalesce(error_no, '0') AS error_no),
            coalesce(error_no, '0') <> '0' AS failed
        FROM classified WHERE reason IS NULL),
    steps AS (
        SELECT *, lpad(step_no::VARCHAR, 3, '0') AS step_code,
            date_diff('second', step_start, step_end) AS step_seconds,
            {_elapsed_time_sql("step_start", "step_end")} AS step_elapsed, {_elapsed_time_sql("run_start", "step_end")} AS run_elapsed,
            if(dml_kind = 'I', coalesce(row_count, 0), 0) AS insert_count,
            if(dml_kind = 'D', coalesce(row_count, 0), 0) AS delete_count,
            if(dml_kind = 'L', coalesce(row_count, 0), 0) AS read_count,
            if(dml_kind = 'R', coalesce(row_count, 0), 0) AS reject_count,
            if(failed, '99', '00') AS result_code, if(failed, error_detail::VARCHAR, ' ') AS error_text,
            failed OR step_no >= 998 AS is_final, called_at >= TIMESTAMP '2026-03-01' AS is_new,
            row_number() OVER (run ORDER BY call_seq) AS call_no, count(*) OVER run AS call_count,
            bool_or(failed) OVER run AS had_error, max(step_end) OVER run AS latest_end
        FROM typed WINDOW run AS (PARTITION BY program_id, run_start)),
    last_steps AS (SELECT *, NOT failed AND step_no >= 998 AS complete FROM steps WHERE call_no = call_count)"""

LATEST_RUNS = """
    latest_runs AS (
        SELECT *, count(*) OVER program AS runs FROM last_steps
        WINDOW program AS (PARTITION BY program_id) QUALIFY run_start = max(run_start) OVER program)"""

# CTEs that parse the control lists into name-value pairs, one map per record, and the job list entries.
CONTROL_LISTS = f"""
    split_lines AS (
        SELECT *, line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header,
            list_transform(
                regexp_extract_all(',' || if(is_header, ltrim(line_text, chr(65279)), line_text),
                    ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
                lambda raw: if(raw[1] = '"',
                    replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                        || regexp_replace(raw, '^"(?:[^"]|"")*"?', ''),
                    raw)) AS fields
        FROM control_lines),
    cells AS (
        SELECT file_id, line_id, list_type, field_name, coalesce({trim_sql("fields[place]")}, '') AS field_value
        FROM split_lines JOIN (
            SELECT file_id, field_name, max(place) AS place
            FROM (SELECT file_id, unnest(fields) AS field_name, generate_subscripts(fields, 1) AS place
                  FROM split_lines WHERE is_header)
            WHERE field_name <> '' GROUP BY ALL) USING (file_id)
        WHERE NOT is_header AND list_max(fields) <> '' AND NOT starts_with({trim_sql("fields[1]")}, '#')),
    records AS (SELECT line_id, list_type, map(list(field_name), list(field_value)) AS v FROM cells GROUP BY ALL),
    listed_jobs AS (
        SELECT line_id, list_type AS program_type, v, coalesce(v['mid'], '') AS mid,
            coalesce(v['pgm_id'], '') AS pgm_id, coalesce(v['use_yn'], '') IN ('', 'Y', 'y') AS enabled,
            regexp_replace(string_split(pgm_id, '/')[-1], '[.][^.]*$', '') AS program_id
        FROM records WHERE list_type IN ('dw', 'dm'))"""
