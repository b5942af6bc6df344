-- uses: silver_sales
WITH l AS (
  SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, CAST(sls_ship_dt - sls_order_dt AS INTEGER) AS days
  FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
), v AS (
  SELECT order_year, days, count(*) AS n FROM l GROUP BY 1, 2
), c AS (
  SELECT *, sum(n) OVER (PARTITION BY order_year ORDER BY days) AS cum, sum(n) OVER (PARTITION BY order_year) AS total FROM v
)
SELECT order_year, count(*) AS lines, avg(days) AS avg_days, min(days) AS min_days, max(days) AS max_days,
       (SELECT min(days) FROM c WHERE c.order_year = l.order_year AND c.cum * 2 >= c.total) AS median_days
FROM l GROUP BY order_year
