-- uses: fact_wide
SELECT customer_id, count(DISTINCT order_number) AS orders, count(*) AS lines,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, min(order_date) AS first_order, max(order_date) AS last_order,
       coalesce(sum(sales_amount), 0) / count(DISTINCT order_number) AS avg_order_value
FROM fact_wide WHERE customer_key IS NOT NULL GROUP BY 1
