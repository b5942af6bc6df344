-- uses: fact_wide
SELECT country, count(DISTINCT order_number) AS orders, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
       CASE WHEN count(DISTINCT order_number) > 0 THEN coalesce(sum(sales_amount), 0) / count(DISTINCT order_number) END AS avg_order_value
FROM fact_wide GROUP BY 1
