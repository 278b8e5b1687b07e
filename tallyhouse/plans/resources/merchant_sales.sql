-- 가맹점별 일 매출: one day's slips per system and merchant.
SELECT :program_id AS program_id,
       :standard_date AS standard_date,
       side,
       merchant_name,
       count(*) AS slip_count,
       CAST(sum(sales_amount) AS DECIMAL(38, 2)) AS sales_amount
FROM IDENTIFIER(:table_name)
WHERE stat_dt = to_date(:standard_date, 'yyyyMMdd')
GROUP BY side, merchant_name
