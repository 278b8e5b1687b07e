"""DuckDB reference queries for the schema check jobs."""

from tallyhouse.plans.common_sql import trim_sql

_EXCLUDED = "EXISTS (FROM excluded_tables x WHERE x.layer = f.layer AND x.table_name = f.table_name)"
_NUMBERED_ROUND = "check_type = '04' AND regexp_full_match(round_no, '[0-9]{1,2}')"

NUMBER_FINDINGS = f"""
    SELECT finding_id, layer, table_name, kind, row_number() OVER w AS sort_key,
        count(*) FILTER (kind = '2테이블컬럼검증') OVER w AS column_no,
        count(*) FILTER (kind = '3테이블컬럼TYPE검증') OVER w AS type_no, count(*) OVER () AS total_count
    FROM (SELECT finding_id, layer, {trim_sql("table_name")} AS table_name,
              if(kind = '2차테이블컬럼검증', '2테이블컬럼검증', kind) AS kind
          FROM meta_findings f WHERE NOT {_EXCLUDED})
    WINDOW w AS (PARTITION BY layer, table_name ORDER BY kind NULLS LAST, finding_id)"""

FIRST_FINDINGS = f"""
    SELECT finding_id, layer, table_name, kind,
        CASE kind WHEN '2테이블컬럼검증' THEN column_no WHEN '3테이블컬럼TYPE검증' THEN type_no END AS kind_no
    FROM ({NUMBER_FINDINGS}) WHERE kind = '1테이블검증' OR kind_no <= 3"""

RENDER_FINDINGS = f"""
    SELECT finding_id, layer, table_name, sort_key, CASE
        WHEN kind = '1테이블검증' THEN
            '\n[ 테이블검증 ]\n  -. TABLE : ' || table_name || '\n  -.     오류내용 : ' || message
        WHEN kind = '2테이블컬럼검증' AND column_no <= 3 THEN
            if(column_no = 1, '\n[ 테이블컬럼검증 ]\n  -. TABLE : ' || table_name, '')
            || '\n     COLUMN : ' || column_name || ',  오류내용 : ' || message
            || if(column_no = 3, '\n 상위컬럼외 다수 테이블컬럼명 오류. ', '')
        WHEN kind = '3테이블컬럼TYPE검증' AND type_no <= 3 THEN
            if(type_no = 1, '\n[ 테이블컬럼TYPE검증 ]\n  -. TABLE : ' || table_name, '')
            || '\n     COLUMN : ' || column_name
            || concat(', Type : ', data_type, ' 컬럼길이 : ', data_length, ' 소수점길이 : ', data_scale)
            || ',  오류내용 : ' || message || if(type_no = 3, '\n 상위컬럼외 다수 테이블컬럼TYPE 오류. ', '')
        END AS fragment
    FROM ({NUMBER_FINDINGS}) JOIN (
        SELECT finding_id, {trim_sql("column_name")} AS column_name, {trim_sql("message")} AS message,
            data_type, data_length, data_scale
        FROM meta_findings) USING (finding_id)
    WHERE fragment IS NOT NULL"""


def _report_rows_sql(results_sql: str) -> str:
    return f"""
    SELECT '20260331' AS base_date, layer, table_name, 'BI메타검증_테이블단위' AS column_name, check_class,
        '04' AS check_type,
        (SELECT printf('%02d', coalesce(max(try_cast(round_no AS INT)), 0) + 1) FROM report_history
         WHERE base_date = '20260331' AND {_NUMBERED_ROUND}) AS round_no,
        '테이블메타검증' AS description, 'MCSBM_008_01' AS program_id, ' ' AS param_value,
        result_flag::BIGINT AS result_flag, report, 1::BIGINT AS population
    FROM ({results_sql})"""


METADATA_REPORT = _report_rows_sql(
    f"""
    SELECT r.layer, r.table_name, last(check_class ORDER BY sort_key) AS check_class, 1 AS result_flag,
        string_agg(fragment, '' ORDER BY sort_key) AS report
    FROM ({RENDER_FINDINGS}) r JOIN meta_findings USING (finding_id) GROUP BY r.layer, r.table_name"""
)

PASSED_TABLES = _report_rows_sql(
    f"""
    SELECT DISTINCT layer, table_name, '03' AS check_class, 0 AS result_flag, 'BI메타검증결과 테이블 정상매핑됨' AS report
    FROM column_catalog f WHERE side = 'actual' AND NOT {_EXCLUDED}
        AND NOT EXISTS (FROM meta_findings m WHERE m.layer = f.layer AND {trim_sql("m.table_name")} = f.table_name)"""
)

LAST_FINDING_ATTRIBUTES = f"""
    SELECT r.layer, r.table_name, finding_id, n.kind, {trim_sql("column_name")} AS column_name, check_class,
        string_agg(fragment, '') OVER (one_table ORDER BY r.sort_key) AS report
    FROM ({RENDER_FINDINGS}) r JOIN ({NUMBER_FINDINGS}) n USING (finding_id) JOIN meta_findings USING (finding_id)
    WINDOW one_table AS (PARTITION BY r.layer, r.table_name) QUALIFY r.sort_key = max(r.sort_key) OVER one_table"""

COUNT_FINDINGS = f"""
    SELECT count(*) AS all_findings, count(*) FILTER (is_excluded) AS excluded_findings,
        count(name) FILTER (NOT is_excluded) AS open_findings,
        count(*) FILTER (NOT is_excluded AND name IS NULL) AS unnamed_findings,
        count(DISTINCT (layer, name)) FILTER (NOT is_excluded AND name IS NOT NULL) AS open_tables
    FROM (SELECT layer, {trim_sql("table_name")} AS name, {_EXCLUDED} AS is_excluded FROM meta_findings f)"""

NEXT_REPORT_ROUND = f"""
    SELECT base_date, max(n) AS last_round, if(last_round < 99, printf('%02d', last_round + 1), NULL) AS next_round,
        last_round = 99 AS exhausted
    FROM (SELECT base_date, if({_NUMBERED_ROUND}, try_cast(round_no AS BIGINT), 0) AS n FROM report_history
          UNION ALL SELECT '20260401', 0)
    GROUP BY base_date"""

REPORT_STATUS_CHANGES = f"""
    SELECT layer, table_name, len(flags) AS check_count, last_date, last_round,
        coalesce(list_position(flags, 0) - 1, len(flags)) AS failing_streak,
        CASE flags[:2] WHEN [0] THEN 'first_pass' WHEN [1] THEN 'first_fail' WHEN [0, 1] THEN 'fixed'
            WHEN [1, 0] THEN 'regressed' WHEN [1, 1] THEN 'still_failing' ELSE 'still_passing' END AS status
    FROM (
        SELECT layer, table_name, max(base_date) AS last_date, last(n ORDER BY base_date, n) AS last_round,
            list(flag ORDER BY base_date DESC, n DESC) AS flags
        FROM (SELECT layer, table_name, base_date, try_cast(round_no AS BIGINT) AS n, max(result_flag) AS flag
              FROM report_history WHERE {_NUMBERED_ROUND} AND result_flag IN (0, 1) GROUP BY ALL)
        GROUP BY ALL)"""


def _catalog_columns_sql(side: str) -> str:
    return f"""
        SELECT layer, table_name, column_name, true AS is_{side},
            data_type AS {side}_type, data_length AS {side}_length, data_scale AS {side}_scale
        FROM column_catalog WHERE side = '{side}'
        QUALIFY entry_id = max(entry_id) OVER (PARTITION BY layer, table_name, column_name)"""


_TABLES = """
    SELECT layer, table_name, if(count(DISTINCT side) = 2, 'both', min(side)) AS sides
    FROM column_catalog WHERE side IN ('actual', 'declared') GROUP BY ALL"""

SCHEMA_DRIFT = f"""
    SELECT layer, table_name, column_name,
        if(is_actual AND is_declared, '3테이블컬럼TYPE검증', '2테이블컬럼검증') AS kind,
        CASE WHEN is_actual AND is_declared THEN 'both' WHEN is_actual THEN 'actual' ELSE 'declared' END AS found_in,
        actual_type, actual_length, actual_scale, declared_type, declared_length, declared_scale
    FROM (FROM ({_catalog_columns_sql("actual")}) FULL JOIN ({_catalog_columns_sql("declared")}) USING (layer, table_name, column_name))
    JOIN ({_TABLES}) USING (layer, table_name)
    WHERE sides = 'both' AND (is_actual, actual_type, actual_length, actual_scale)
        IS DISTINCT FROM (is_declared, declared_type, declared_length, declared_scale)
    UNION ALL BY NAME
    SELECT layer, table_name, '1테이블검증' AS kind, sides AS found_in FROM ({_TABLES}) WHERE sides <> 'both'"""

# The schema check result, excluding the report text.
SCHEMA_CHECK_COUNTS = f"""
    SELECT layer, table_name, (count(kind) > 0)::BIGINT AS result_flag,
        count(*) FILTER (kind[1] = '1') AS table_findings, count(*) FILTER (kind[1] = '2') AS column_findings,
        count(*) FILTER (kind[1] = '3') AS type_findings,
        coalesce(min(column_name, 3) FILTER (kind[1] = '2'), []) AS listed_columns,
        coalesce(min(column_name, 3) FILTER (kind[1] = '3'), []) AS listed_types
    FROM ({_TABLES}) f LEFT JOIN ({SCHEMA_DRIFT}) USING (layer, table_name) WHERE NOT {_EXCLUDED} GROUP BY ALL"""
