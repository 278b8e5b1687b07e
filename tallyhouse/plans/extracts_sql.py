"""DuckDB reference queries for the extract jobs."""

from tallyhouse.plans.common_sql import trim_sql

_VALUE_COLUMNS = """stat_dt stat_ym member_no merchant_name sales_amount product_amount purchase_count approved_text
    legacy_record""".split()
_SLIP_COLUMNS = ", ".join(["slip_no", *_VALUE_COLUMNS])


def _rows(side: str) -> str:
    return f"SELECT {_SLIP_COLUMNS} FROM slip_extracts WHERE side = '{side}'"


def _unique_key_rows_sql(side: str) -> str:
    return f"FROM (SELECT DISTINCT * FROM ({_rows(side)})) QUALIFY count(*) OVER (PARTITION BY slip_no) = 1"


def compare_totals_sql(**measures: str) -> str:
    columns = ", ".join(
        f"{measure} FILTER (side = '{side}') AS {side}_{label}"
        for label, measure in measures.items()
        for side in ("source", "target")
    )
    match_condition = " AND ".join(
        f"source_{label} IS NOT DISTINCT FROM target_{label}" for label in measures
    )
    return f"""
    SELECT stat_dt, {columns}, {match_condition} AS agrees
    FROM slip_extracts WHERE side IN ('source', 'target') GROUP BY stat_dt"""


COMPARE_EXTRACTS = f"""
    SELECT 'source' AS side, * FROM ({_rows("source")} EXCEPT ALL {_rows("target")})
    UNION ALL SELECT 'target', * FROM ({_rows("target")} EXCEPT ALL {_rows("source")})"""

EXTRACT_COLUMN_DIFFS = (
    f"WITH s AS ({_unique_key_rows_sql('source')}), t AS ({_unique_key_rows_sql('target')})"
    + " UNION ALL ".join(
        f"""
    SELECT slip_no, '{name}' AS column_name, s.{name}::VARCHAR AS source_value, t.{name}::VARCHAR AS target_value
    FROM s JOIN t USING (slip_no) WHERE s.{name} IS DISTINCT FROM t.{name}"""
        for name in _VALUE_COLUMNS
    )
)

_COMBINING_CHAR_PATTERN = r"'[\x{1100}-\x{11FF}\x{0300}-\x{036F}]'"

EXTRACT_DIFF_CAUSES = f"""
    SELECT column_name,
        CASE WHEN coalesce(s, '') = coalesce(t, '') THEN 'null_or_empty' WHEN t IS NULL THEN 'lost'
             WHEN s IS NULL THEN 'filled_in'
             WHEN column_name = 'stat_dt' THEN if(abs(s::DATE - t::DATE) = 1, 'date_shift', 'other')
             WHEN column_name IN ('member_no', 'sales_amount', 'product_amount', 'purchase_count') THEN
                 CASE WHEN s_cents = -t_cents THEN 'sign_flip'
                      WHEN abs(s_cents - t_cents) < 10 ** if(t_cents = 0, 5, least(zeros, 8)) THEN 'rounding'
                      ELSE 'other' END
             WHEN {trim_sql("s")} = {trim_sql("t")} THEN 'padding' WHEN starts_with(s, t) THEN 'cut_off'
             WHEN regexp_matches(t, {_COMBINING_CHAR_PATTERN}) AND NOT regexp_matches(s, {_COMBINING_CHAR_PATTERN}) THEN 'decomposed'
             ELSE 'other' END AS cause,
        count(*) AS changed_values, min(slip_no) AS first_slip_no
    FROM (SELECT *, (try_cast(s AS DECIMAL(30, 2)) * 100)::HUGEINT AS s_cents,
              (try_cast(t AS DECIMAL(30, 2)) * 100)::HUGEINT AS t_cents,
              length(regexp_extract(t_cents::VARCHAR, '0*$')) AS zeros
          FROM ({EXTRACT_COLUMN_DIFFS}) diffs(slip_no, column_name, s, t))
    GROUP BY ALL"""

RECONCILE_EXTRACT_TOTALS = compare_totals_sql(
    rows="count(*)",
    members="count(DISTINCT member_no)",
    merchants="count(DISTINCT merchant_name)",
    amount="sum(sales_amount)",
)

PREVIEW_TABLE = f"""
    SELECT side, row_number() OVER (PARTITION BY side ORDER BY {_SLIP_COLUMNS}) AS place,
        count(*) OVER (PARTITION BY side) AS total_rows, {_SLIP_COLUMNS}
    FROM slip_extracts QUALIFY place <= 10"""
