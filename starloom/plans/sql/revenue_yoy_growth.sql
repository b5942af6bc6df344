-- uses: fact_wide
WITH y AS (
  SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM fact_wide WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.category, a.order_year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue != 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
