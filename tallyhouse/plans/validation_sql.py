"""DuckDB SQL equivalents of the validation jobs."""

from tallyhouse.plans.common_sql import CONTROL_LISTS, STEPS, parse_timestamp_sql
from tallyhouse.plans.schema_check_sql import SCHEMA_DRIFT


def _json_number_sql(expr: str) -> str:
    return f"coalesce({expr}::VARCHAR, 'null')"


VALIDATION_SNAPSHOT_FLAT = f"""
    SELECT table_name, DATE '2026-01-01' AS stat_dt, 1::BIGINT AS seq, row_count,
        printf('{{"filter_type":"%s","%s":"%s","filtered_count":%d,"filtered_sum":%s}}',
            filter_type, filter_type, filter_value, filtered_count,
            {_json_number_sql("filtered_sum")}) AS filter_stats_json,
        filter_type, filter_value, filtered_count, filtered_sum
    FROM (
        SELECT 'bill_lines' AS table_name, 'stat_dt' AS filter_type, '2026-01-01' AS filter_value,
            count(*) AS row_count, count(*) FILTER (due_date = DATE '2026-01-01') AS filtered_count,
            (sum(amount) FILTER (due_date = DATE '2026-01-01'))::DECIMAL(38, 2) AS filtered_sum
        FROM bill_lines
        UNION ALL
        SELECT 'slip_extracts', 'stat_ym', '202601', count(*), count(*) FILTER (stat_ym = '202601'),
            sum(sales_amount) FILTER (stat_ym = '202601')
        FROM slip_extracts)"""

VALIDATION_SNAPSHOT_NESTED = f"""
    SELECT side || '.slips' AS table_name, DATE '2026-01-01' AS stat_dt, 1::BIGINT AS seq, row_count,
        printf('{{"filter_type":"stat_dt","stat_dt":"2026-01-01","filtered_count":%d,'
                || '"metrics":{{"상품금액":%s,"구매횟수":%s}}}}',
            filtered_count, {_json_number_sql("product_amount")}, {_json_number_sql("purchase_count")}) AS filter_stats_json,
        filtered_count, product_amount, purchase_count
    FROM (
        SELECT side, count(slip_no) AS row_count, count(*) FILTER (stat_dt = DATE '2026-01-01') AS filtered_count,
            sum(product_amount) FILTER (stat_dt = DATE '2026-01-01') AS product_amount,
            (sum(purchase_count) FILTER (stat_dt = DATE '2026-01-01'))::BIGINT AS purchase_count
        FROM (VALUES ('source'), ('target')) sides(side) LEFT JOIN slip_extracts USING (side) GROUP BY side)"""

VALIDATION_SUMMARY = f"""
    SELECT 'bill_lines' AS table_name, DATE '2026-01-01' AS stat_dt, 1::BIGINT AS seq,
        (SELECT count(*) FROM bill_lines) AS row_count,
        printf('{{"filter_type":"loaded_at","loaded_at":"202601","filtered_count":%d,'
                || '"metrics":{{"amount":%s,"paid":%s}}}}',
            count(*), {_json_number_sql("sum(amount)::DECIMAL(38, 2)")}, {_json_number_sql("sum(paid)::DECIMAL(38, 2)")}
        ) AS filter_stats_json
    FROM bill_lines WHERE strftime(loaded_at, '%Y%m') = '202601'"""


def _unpivot_cells_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, row_no, column_name, cell.content
        FROM (UNPIVOT (SELECT row_number() OVER () AS row_no,
                           {{'content': COLUMNS(*)::VARCHAR}} AS "\\0" FROM {table})
              ON COLUMNS(* EXCLUDE row_no) INTO NAME column_name VALUE cell)"""


def _enabled_columns_sql(flag_key: str, prefix: str) -> str:
    columns_sql = f"list_filter(list_distinct([v['{prefix}1'], v['{prefix}2']]), lambda name: name <> '')"
    return f"if(coalesce(v['{flag_key}'], '') IN ('', 'Y', 'y'), {columns_sql}, [])"


# Unpivot the tables to one row per cell so that the specs can select columns by name at query time.
PROFILE_FROM_SPECS = f"""
    WITH {CONTROL_LISTS},
    table_cells AS MATERIALIZED (
        {" UNION ALL ".join(map(_unpivot_cells_sql, ("bill_lines", "bill_headers", "credit_items", "slip_extracts")))}),
    tables AS (
        SELECT table_name, list(column_name) AS names, list(column_name) FILTER (data_type = 'DATE') AS dates,
            list(column_name) FILTER (numeric_precision IS NOT NULL) AS numbers,
            (SELECT coalesce(max(row_no), 0) FROM table_cells c WHERE c.table_name = t.table_name) AS all_cnt
        FROM information_schema.columns t
        WHERE table_name IN ('bill_lines', 'bill_headers', 'credit_items', 'slip_extracts') GROUP BY table_name),
    specs AS (
        SELECT *, row_number() OVER (PARTITION BY table_name, stat_dt ORDER BY line_id) + (
            SELECT coalesce(max(seq), 0) FROM snapshot_history h
            WHERE side = 'target' AND h.table_name = s.table_name AND h.stat_dt = s.stat_dt) AS seq
        FROM (SELECT line_id, coalesce(v['v_program_name'], '') AS program_name, v['v_table_name'] AS table_name,
                  ({parse_timestamp_sql("v['v_stat_dt']", "%Y%m%d")})::DATE AS stat_dt,
                  {_enabled_columns_sql("v_filter_yn", "v_filter_col")} AS filters,
                  {_enabled_columns_sql("v_metric_cnt_yn", "v_cnt_col")} AS counted,
                  {_enabled_columns_sql("v_metric_sum_yn", "v_sum_col")} AS summed
              FROM records WHERE list_type = 'profile' AND coalesce(v['v_use_yn'], '') IN ('', 'Y', 'y')) s
        JOIN tables USING (table_name)
        WHERE stat_dt IS NOT NULL AND list_has_all(coalesce(dates, []), filters)
            AND list_has_all(names, counted) AND list_has_all(numbers, summed)),
    period_cells AS (
        SELECT line_id, row_no, column_name, content FROM specs JOIN table_cells USING (table_name)
        QUALIFY len(filters) = count(*) FILTER (list_contains(filters, column_name) AND content = stat_dt::VARCHAR)
            OVER (PARTITION BY line_id, row_no)),
    wanted AS (
        SELECT line_id, 'FILTER_CNT' AS prefix, NULL AS column_name FROM specs
        UNION ALL SELECT line_id, 'distinct_', unnest(counted) FROM specs
        UNION ALL SELECT line_id, 'sum_', unnest(summed) FROM specs),
    measured AS (
        SELECT line_id, column_name, count(*) AS row_count, count(DISTINCT content) AS value_count,
            sum(try_cast(content AS DECIMAL(30, 2))) AS total
        FROM period_cells GROUP BY ALL)
    SELECT s.line_id, program_name, table_name, stat_dt, seq, all_cnt, concat(prefix, w.column_name) AS metric,
        (CASE prefix WHEN 'sum_' THEN total WHEN 'distinct_' THEN coalesce(value_count, 0)
            ELSE coalesce(row_count, 0) END)::DECIMAL(38, 2) AS metric_value
    FROM specs s JOIN wanted w ON w.line_id = s.line_id
    LEFT JOIN measured m ON m.line_id = s.line_id AND m.column_name = coalesce(w.column_name, names[1])"""

PROFILE_TABLE = """
    SELECT stat_dt, count(*) AS filter_cnt, count(DISTINCT slip_no) AS distinct_slip_no,
        count(DISTINCT member_no) AS distinct_member_no, sum(sales_amount) AS sum_sales_amount,
        sum(purchase_count)::DECIMAL(38, 2) AS sum_purchase_count
    FROM slip_extracts GROUP BY stat_dt"""

PROFILE_BACKFILL = """
    SELECT stat_dt, (SELECT count(*) FROM bill_lines) AS all_cnt, count(due_date) AS filter_cnt,
        count(DISTINCT bill_no) AS distinct_bill_no, count(DISTINCT member_no) AS distinct_member_no,
        sum(amount)::BIGINT AS sum_amount, sum(paid)::BIGINT AS sum_paid
    FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS stat_dt)
    LEFT JOIN bill_lines ON due_date = stat_dt GROUP BY stat_dt"""

SCAN_PERIOD = """
    SELECT 'bill_lines' AS table_name, 'due_date' AS period_column, '202601' AS period_value, bill_no AS row_id
    FROM bill_lines WHERE strftime(due_date, '%Y%m') = '202601'
    UNION ALL SELECT 'slip_extracts', 'stat_dt', '20260101', slip_no FROM slip_extracts WHERE stat_dt = '2026-01-01'
    UNION ALL SELECT 'slip_extracts', 'stat_ym', '202601', slip_no FROM slip_extracts WHERE stat_ym = '202601'
    UNION ALL SELECT 'step_calls', 'called_at', '20260301', call_seq FROM step_calls
    WHERE called_at::DATE = '2026-03-01'"""

_STATS_JSON = "if(json_valid(stats_json), stats_json, '{}')::JSON"


def _number(json_expr: str, sql_type: str = "DECIMAL(38, 2)") -> str:
    return f"if(json_type({json_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(({json_expr})::VARCHAR AS {sql_type}), NULL)"


def _json_string_sql(json_expr: str) -> str:
    return f"if(json_type({json_expr}) = 'VARCHAR', ({json_expr}) ->> '$', NULL)"


_PERIOD_COUNT = _number(f"{_STATS_JSON} -> 'FILTER_CNT'", "DECIMAL(38, 19)")
_WHOLE_PERIOD_COUNT = f"if({_PERIOD_COUNT} = floor({_PERIOD_COUNT}), try_cast({_PERIOD_COUNT} AS BIGINT), NULL)"
_LATEST_SNAPSHOTS = """SELECT * FROM snapshot_history
    QUALIFY row_number() OVER (PARTITION BY side, table_name, stat_dt ORDER BY seq DESC, snapshot_id DESC) = 1"""
_SNAPSHOT_METRICS = f"""
    SELECT snapshot_id, 'ALL_CNT' AS metric, all_cnt::DECIMAL(38, 2) AS amount FROM snapshot_history
    UNION ALL SELECT snapshot_id, key, {_number("value")} FROM snapshot_history, json_each({_STATS_JSON})
    WHERE key = 'FILTER_CNT'
    UNION ALL SELECT snapshot_id, key, {_number("value")} FROM snapshot_history, json_each({_STATS_JSON} -> 'METRICS_CNT')
    WHERE starts_with(key, 'distinct_') OR starts_with(key, 'sum_')"""

READ_SNAPSHOT_METRICS = f"""
    SELECT row_number() OVER (ORDER BY table_name, seq, snapshot_id) AS listing_no, snapshot_id, side, program_name,
        table_name, stat_dt, seq, all_cnt, {_json_string_sql(f"{_STATS_JSON} -> 'FILTER_TYPE'")} AS filter_column,
        {_json_string_sql(f"{_STATS_JSON} -> 'FILTER_VALUE'")} AS filter_value, {_WHOLE_PERIOD_COUNT} AS filter_cnt,
        {_number(f"{_STATS_JSON} -> 'METRICS_CNT' -> 'distinct_카드번호'")} AS distinct_cards,
        {_number(f"{_STATS_JSON} -> 'METRICS_CNT' -> 'sum_정산금액'")} AS settled_amount
    FROM snapshot_history"""

NEXT_SNAPSHOT_SEQ = """
    SELECT side, table_name, stat_dt, coalesce(max(seq) + 1, 1) AS next_seq, count(seq) AS snapshot_count,
        count(seq) - count(DISTINCT seq) AS clashes
    FROM (SELECT side, table_name, stat_dt FROM snapshot_history
          UNION SELECT side, table_name, DATE '2026-03-31' FROM snapshot_history)
    LEFT JOIN snapshot_history USING (side, table_name, stat_dt) GROUP BY ALL"""

RECONCILE_SNAPSHOTS = f"""
    WITH latest AS (FROM ({_LATEST_SNAPSHOTS}) JOIN ({_SNAPSHOT_METRICS}) USING (snapshot_id))
    SELECT table_name, stat_dt, metric, s.amount AS source_value, t.amount AS target_value,
        t.amount - s.amount AS difference,
        CASE WHEN t.side IS NULL THEN 'source_only' WHEN s.side IS NULL THEN 'target_only'
             WHEN s.amount IS DISTINCT FROM t.amount THEN 'mismatch' ELSE 'match' END AS status
    FROM (FROM latest WHERE side = 'source') s
    FULL JOIN (FROM latest WHERE side = 'target') t USING (table_name, stat_dt, metric)"""

SNAPSHOT_VERSION_CHANGES = f"""
    WITH versions AS (
        SELECT snapshot_id,
            lag(snapshot_id) OVER (PARTITION BY side, table_name, stat_dt ORDER BY seq, snapshot_id) AS previous_id,
            side, table_name, stat_dt, seq
        FROM snapshot_history QUALIFY previous_id IS NOT NULL)
    SELECT v.* EXCLUDE either_id, metric, max(amount) FILTER (either_id = previous_id) AS old_value,
        max(amount) FILTER (either_id = v.snapshot_id) AS new_value
    FROM (SELECT *, unnest([snapshot_id, previous_id]) AS either_id FROM versions) v
    JOIN ({_SNAPSHOT_METRICS}) m ON m.snapshot_id = either_id
    GROUP BY ALL HAVING old_value IS DISTINCT FROM new_value"""

SNAPSHOT_COUNT_OUTLIERS = f"""
    SELECT *, median(filter_cnt) OVER series AS usual_cnt,
        CASE WHEN filter_cnt < usual_cnt / 2 THEN 'low' WHEN filter_cnt > usual_cnt * 1.5 THEN 'high' END AS direction
    FROM (SELECT side, table_name, stat_dt, {_WHOLE_PERIOD_COUNT} AS filter_cnt FROM ({_LATEST_SNAPSHOTS}))
    WHERE filter_cnt IS NOT NULL WINDOW series AS (PARTITION BY side, table_name)
    QUALIFY count(*) OVER series >= 7 AND direction IS NOT NULL"""

_SIGNOFF_CHECKS = f"""
    WITH {STEPS}
    SELECT t.layer, t.table_name,
        NOT EXISTS (FROM ({SCHEMA_DRIFT}) d WHERE d.layer = t.layer AND d.table_name = t.table_name) AS schema_ok,
        stat_dt AS checked_dt, data_ok, run_start AS last_run_start, complete AS load_ok
    FROM (SELECT DISTINCT layer, table_name FROM column_catalog WHERE side = 'actual') t
    LEFT JOIN (SELECT table_name, stat_dt, bool_and(status = 'match') AS data_ok FROM ({RECONCILE_SNAPSHOTS})
               GROUP BY table_name, stat_dt QUALIFY stat_dt = max(stat_dt) OVER (PARTITION BY table_name)) s
        ON s.table_name = t.layer || '.' || t.table_name
    LEFT JOIN (SELECT target_table, run_start, complete FROM last_steps
               QUALIFY row_number() OVER (PARTITION BY target_table ORDER BY run_start DESC, program_id DESC) = 1)
        ON target_table = t.layer || '.' || t.table_name"""

MIGRATION_SIGNOFF = f"SELECT *, coalesce(schema_ok AND data_ok AND load_ok, false) AS signed_off FROM ({_SIGNOFF_CHECKS})"


def _period_metrics_sql(table: str, column: str, start: str, **sums: str) -> str:
    metrics = {
        "filtered_count": "count(period)",
        **{label: f"sum({name})" for label, name in sums.items()},
    }
    templates = {
        name: f"{aggregate} FILTER (side = '{{side}}')"
        for name, aggregate in metrics.items()
    }
    templates["row_count"] = f"(SELECT count(*) FROM {table} WHERE side = '{{side}}')"
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS period_column, period AS stat_dt, '{metric}' AS metric,
            ({template.format(side="source")})::DECIMAL(38, 2) AS source_value,
            ({template.format(side="target")})::DECIMAL(38, 2) AS target_value
        FROM (SELECT *, ({start})::DATE AS period FROM {table})
        WHERE side IN ('source', 'target') AND period IS NOT NULL GROUP BY period"""
        for metric, template in templates.items()
    )


_DAILY_SUMS = {name: name for name in ("product_amount", "purchase_count")}

RECONCILE_LISTED_TABLES = f"""
    SELECT *, target_value - source_value AS difference,
        if(source_value IS NOT DISTINCT FROM target_value, 'match', 'mismatch') AS status
    FROM ({_period_metrics_sql("slip_extracts", "stat_dt", "stat_dt", **_DAILY_SUMS)} UNION ALL
          {_period_metrics_sql("slip_extracts", "stat_ym", parse_timestamp_sql("stat_ym", "%Y%m"), filtered_sum="sales_amount")}
          UNION ALL {_period_metrics_sql("snapshot_history", "created_at", "created_at", filtered_sum="all_cnt")})"""

LIST_VALIDATION_SNAPSHOTS = f"""
    SELECT table_name, seq, stat_dt, filter_type AS period_column, 'flat' AS layout,
        unnest(['row_count', 'filtered_count', 'filtered_sum']) AS metric,
        unnest([row_count, filtered_count, filtered_sum])::DECIMAL(38, 12) AS metric_value
    FROM ({VALIDATION_SNAPSHOT_FLAT})
    UNION ALL
    SELECT table_name, seq, stat_dt, 'stat_dt', 'nested', unnest(['row_count', 'filtered_count', '상품금액', '구매횟수']),
        unnest([row_count, filtered_count, product_amount, purchase_count])::DECIMAL(38, 12)
    FROM ({VALIDATION_SNAPSHOT_NESTED})"""
