-- uses: fact_wide
WITH y AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, country, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM fact_wide WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT order_year, country, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_year) != 0 THEN revenue / sum(revenue) OVER (PARTITION BY order_year) END AS share
FROM y
