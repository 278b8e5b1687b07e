"""DuckDB reference queries for the billing jobs. Each line is joined to every header of its account."""

_IS_RECEIVED = "l.last_receipt_date <> DATE '0606-06-06'"
_CREDIT_JOIN_CONDITION = """c.bill_no = l.bill_no AND c.product_code = l.product_code
    AND c.mgmt_no = l.mgmt_no AND c.detail_code = l.detail_code"""
_HAS_CREDIT = f"EXISTS (FROM credit_items c WHERE {_CREDIT_JOIN_CONDITION} AND c.deleted = 0 AND c.bill_code = '00')"


def _rollup_sql(condition: str) -> str:
    return f"""
    SELECT bill_no, product_code, mgmt_no, max(member_no) AS member_no, max(member_seq) AS member_seq,
        max(if(if(left(product_code, 1) IN ('2', '7', '8'), reached, paid = 1 OR installment_no <> 0),
            installment_no, 0)) AS last_installment,
        CASE WHEN (count(month_count) = 1 AND max(month_count) = 0)
               OR (count(month_count) > 0 AND sum(paid) = count(month_count)) THEN max(paid)
             ELSE if(max(month_count) = sum(if(in_time, paid, 0)), 1, 0) END AS fully_paid,
        min(if(reached, hold_code, 'Z')) AS hold_code
    FROM (
        SELECT l.*, {_IS_RECEIVED} OR l.due_date <= h.last_due_date AS reached,
            {_IS_RECEIVED} OR l.due_date <= h.last_receipt_date AS in_time
        FROM bill_lines l JOIN bill_headers h USING (bill_no)
        WHERE l.detail_code = '00' AND l.deleted = 0 AND {_HAS_CREDIT} AND {condition})
    GROUP BY ALL"""


BILLING_ROLLUP = _rollup_sql("true")

BILLING_ROLLUP_REFRESH = f"""
    SELECT n.*, CASE WHEN o.bill_no IS NULL THEN 'inserted' WHEN n IS DISTINCT FROM o THEN 'updated'
                     ELSE 'unchanged' END AS action
    FROM ({BILLING_ROLLUP}) n LEFT JOIN ({_rollup_sql("l.loaded_at < TIMESTAMP '2026-03-01'")}) o
        ON n.bill_no = o.bill_no AND n.product_code = o.product_code AND n.mgmt_no = o.mgmt_no"""

BILLING_MEMBER_STATUS = f"""
    SELECT member_no, count(DISTINCT bill_no) AS bill_count, count(*) AS item_count,
        count(*) FILTER (fully_paid = 1) AS paid_items,
        count(*) FILTER (fully_paid IS DISTINCT FROM 1) AS open_items,
        count(*) FILTER (hold_code = 'Z') AS not_due_items,
        max(last_installment) FILTER (fully_paid IS DISTINCT FROM 1) AS top_open_installment
    FROM ({BILLING_ROLLUP}) GROUP BY ALL"""

BILLING_LINE_DISPOSITION = f"""
    SELECT due_month, disposition, count(*) AS line_count, count(*) FILTER (received) AS received_count,
        sum(amount)::BIGINT AS amount
    FROM (
        SELECT coalesce(strftime(due_date, '%Y%m'), 'none') AS due_month, amount, {_IS_RECEIVED} AS received,
            CASE WHEN deleted IS DISTINCT FROM 0 THEN 'deleted'
                 WHEN detail_code IS DISTINCT FROM '00' THEN 'other_detail'
                 WHEN bill_no NOT IN (SELECT bill_no FROM bill_headers) THEN 'no_header'
                 WHEN NOT {_HAS_CREDIT} THEN 'no_live_credit' ELSE 'kept' END AS disposition
        FROM bill_lines l)
    GROUP BY ALL"""

FLAG_BILLING_LINES = f"""
    SELECT * EXCLUDE line_no FROM (
        SELECT line_no, bill_no, product_code, mgmt_no, installment_no, due_date, paid, count(*) AS header_count,
            left(product_code, 1) IN ('2', '7', '8') AS scheduled,
            bool_or(({_IS_RECEIVED} OR due_date <= last_due_date) IS TRUE) AS reached_by_any,
            bool_and(({_IS_RECEIVED} OR due_date <= last_due_date) IS TRUE) AS reached_by_all,
            count(*) FILTER ({_IS_RECEIVED} OR due_date <= h.last_receipt_date) AS in_time
        FROM (SELECT *, row_number() OVER () AS line_no FROM bill_lines) l JOIN bill_headers h USING (bill_no)
        WHERE l.detail_code = '00' AND l.deleted = 0 AND {_HAS_CREDIT} GROUP BY ALL)"""

LIVE_CREDIT_KEYS = """
    SELECT DISTINCT bill_no, product_code, mgmt_no, detail_code
    FROM credit_items WHERE deleted = 0 AND bill_code = '00'"""

_ACCOUNT_COUNTS = f"""
    SELECT bill_no, live_lines,
        (SELECT count(*) FROM bill_headers h WHERE h.bill_no = a.bill_no) AS header_rows,
        (SELECT count(*) FROM ({LIVE_CREDIT_KEYS}) k WHERE k.bill_no = a.bill_no) AS credit_keys,
        matched_lines
    FROM (
        SELECT bill_no, count(*) AS live_lines, count(*) FILTER (matched) AS matched_lines
        FROM (SELECT bill_no, {_HAS_CREDIT} AS matched FROM bill_lines l WHERE detail_code = '00' AND deleted = 0)
        GROUP BY ALL) a"""

BILLING_JOIN_FANOUT = f"""
    SELECT *, live_lines * header_rows * credit_keys AS rows_by_bill, matched_lines * header_rows AS rows_by_key
    FROM ({_ACCOUNT_COUNTS})"""

UNBILLED_CREDIT_ITEMS = f"""
    SELECT c.*, (SELECT count(*) FROM bill_lines l WHERE {_CREDIT_JOIN_CONDITION} AND l.deleted IS DISTINCT FROM 0) AS dead_lines
    FROM (SELECT bill_no, product_code, mgmt_no, detail_code, count(*) AS credit_rows
          FROM credit_items WHERE deleted = 0 AND bill_code = '00' GROUP BY ALL) c
    WHERE NOT EXISTS (FROM bill_lines l WHERE {_CREDIT_JOIN_CONDITION} AND l.deleted = 0)"""
