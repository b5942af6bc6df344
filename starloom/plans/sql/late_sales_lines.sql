-- uses: judged_sales_details
WITH s AS (
  SELECT j.source_file, j.line_no, j.sls_ord_num,
         CASE WHEN j.sls_order_dt BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(j.sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date,
         CAST(date_trunc('month', d.delivered_at) - INTERVAL 1 MONTH AS DATE) AS covered_month
  FROM judged_sales_details j
  JOIN (SELECT source_file, min(delivered_at) AS delivered_at FROM feed_lines GROUP BY 1) d USING (source_file)
  WHERE j.reason IS NULL
)
SELECT source_file, line_no, sls_ord_num, order_date, covered_month, CAST(covered_month - order_date AS INTEGER) AS days_late
FROM s WHERE order_date < covered_month
