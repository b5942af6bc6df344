-- uses: fact_wide
WITH c AS (
  SELECT customer_id, CAST(year(min(order_date)) AS INTEGER) AS first_year, count(DISTINCT order_number) AS orders
  FROM fact_wide WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
)
SELECT first_year, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE orders >= 2)) / count(*) AS repeat_rate
FROM c GROUP BY 1
