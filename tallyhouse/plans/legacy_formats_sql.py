"""DuckDB reference queries for the legacy format jobs. Byte slicing is emulated character by character."""

from tallyhouse.plans.common_sql import parse_timestamp_sql, trim_sql


def _width(text: str) -> str:
    return rf"length(regexp_replace({text}, '[^\x00-\x7F]', '..', 'g'))"


def _byte_slice_sql(text: str, start: str, length: str = "1000000000") -> str:
    in_range = f"{_width(f'left({text}, i - 1)')} + 1 >= {start} AND {_width(f'left({text}, i)')} < {start} + {length}"
    slice_expr = f"array_to_string([{text}[i] FOR i IN generate_series(1, length({text})) IF {in_range}], '')"
    return f"if({text} IS NULL OR {start} IS NULL, NULL, coalesce({slice_expr}, ''))"


def _byte_substring_sql(text: str, position: str, *length: str) -> str:
    start_cases = f"CASE WHEN {position} < 0 THEN greatest({_width(text)} + {position} + 1, 1) WHEN {position} = 0 THEN 1"
    return _byte_slice_sql(text, f"({start_cases} ELSE {position} END)", *length)


MEASURE_BYTE_WIDTHS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {limit}::BIGINT AS byte_limit, count(*) AS measured,
        max(width) AS max_bytes, sum(width)::BIGINT AS total_bytes, count(*) FILTER (width > {limit}) AS over_limit,
        count(*) FILTER (width > {limit} AND length({name}) <= {limit}) AS over_in_bytes_only
    FROM (SELECT {name}, {_width(name)} AS width FROM {table} WHERE {name} <> '')"""
    for table, name, limit in [
        ("step_calls", "program_id", 100),
        ("step_calls", "step_name", 100),
        ("step_calls", "target_table", 200),
        ("step_calls", "error_no", 200),
        ("meta_findings", "table_name", 100),
        ("meta_findings", "column_name", 120),
        ("meta_findings", "message", 5000),
        ("slip_extracts", "merchant_name", 20),
    ]
)

SLICE_BYTE_FIELDS = f"""
    SELECT slip_no, side, {_byte_slice_sql("legacy_record", "1", "8")} AS merchant_code,
        {_byte_slice_sql("legacy_record", "9", "20")} AS merchant_text, {_byte_slice_sql("legacy_record", "29", "10")} AS district,
        {_byte_slice_sql("legacy_record", "39", "10")} AS amount_text, {_byte_slice_sql("legacy_record", "49")} AS memo
    FROM slip_extracts"""

SQL_WITH_BYTE_FUNCTIONS = f"""
    SELECT slip_no, side, nullif({_width("legacy_record")}, 0) AS record_bytes,
        {_byte_substring_sql("legacy_record", "-9")} AS record_tail, {_byte_substring_sql("merchant_name", "0", "7")} AS name_head,
        {_byte_substring_sql("merchant_name", "-20", "5")} AS name_back,
        {_byte_substring_sql("merchant_name", "purchase_count", "5 - purchase_count")} AS name_part
    FROM slip_extracts"""

PARSE_COMPACT_TIMES = f"""
    SELECT slip_no, side, approved_text,
        CASE WHEN regexp_full_match(approved_text, '[0-9]{{14,20}}') THEN {parse_timestamp_sql("left(approved_text, 14)")}
            + to_microseconds(try_cast(rpad(approved_text[15:], 6, '0') AS BIGINT)) END AS approved_at,
        CASE WHEN approved_at IS NOT NULL THEN 'ok' WHEN coalesce(approved_text, '') = '' THEN 'missing'
             ELSE 'invalid' END AS status
    FROM slip_extracts"""

WITH_BASE_PERIOD = f"""
    SELECT call_seq, base_date, strftime(first_day, '%Y%m') AS base_month,
        CASE WHEN first_day IS NOT NULL THEN
            if(length({trim_sql("base_date")}) = 6, strftime(first_day, '%Y%m%d'), base_date) END AS work_date,
        strftime(first_day, '%Y%m%d') AS month_start, strftime(last_day(first_day), '%Y%m%d') AS month_end
    FROM (SELECT DISTINCT call_seq, base_date, {parse_timestamp_sql("left(base_date, 6)", "%Y%m")} AS first_day FROM step_calls)"""

WITH_RELATIVE_DATES = f"""
    SELECT program_id, base_date, strftime(d, '%Y%m%d') AS work_date, strftime(d, '%Y%m') AS base_month,
        strftime(d, '%Y%m01') AS month_start, strftime(last_day(d), '%Y%m%d') AS month_end,
        strftime(d - to_days(1), '%Y%m%d') AS previous_day, strftime(d + to_months(1), '%Y%m') AS next_month,
        [strftime(d - to_months(n::INT), '%Y%m') FOR n IN generate_series(1, 14)] AS months_back,
        strftime(d - to_months(24), '%Y%m') AS month_back_24,
        strftime(d - to_months(1), '%Y%m01') AS previous_month_start,
        strftime(last_day(d - to_months(1)), '%Y%m%d') AS previous_month_end,
        strftime(last_day(d - to_months(2)), '%Y%m%d') AS second_previous_month_end
    FROM (SELECT *, coalesce({parse_timestamp_sql("base_date", "%Y%m%d")}, {parse_timestamp_sql("base_date", "%Y%m")}) AS d
          FROM (SELECT DISTINCT program_id, {trim_sql("base_date")} AS base_date FROM step_calls))
    WHERE program_id IS NOT NULL AND year(d) BETWEEN 1900 AND 9998"""

WITH_AUDIT_STAMPS = """
    SELECT slip_no, side, make_timestamp(epoch_us(loaded_at)) + INTERVAL 9 HOUR AS loaded_seoul,
        strftime(loaded_seoul, '%Y%m%d') AS business_date, loaded_seoul::DATE - stat_dt AS lag_days,
        '20260331' AS audit_date
    FROM slip_extracts"""
