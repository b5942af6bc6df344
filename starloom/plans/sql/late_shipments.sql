-- uses: silver_sales
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
       (count(*) FILTER (WHERE sls_ship_dt > sls_due_dt)) / count(*) AS late_share
FROM silver_sales
WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL
GROUP BY 1
