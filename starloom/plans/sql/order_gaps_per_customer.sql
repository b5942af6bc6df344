-- uses: silver_sales
WITH d AS (
  SELECT DISTINCT sls_cust_id AS customer_id, sls_order_dt AS d FROM silver_sales
  WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
), g AS (SELECT customer_id, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap FROM d)
SELECT customer_id, count(*) AS order_days, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
