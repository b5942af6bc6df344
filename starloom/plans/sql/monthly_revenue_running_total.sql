-- uses: fact_wide
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM fact_wide WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT month, revenue, CAST(sum(revenue) OVER (ORDER BY month) AS BIGINT) AS running_revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(month) ORDER BY month) AS BIGINT) AS ytd_revenue
FROM m
