-- uses: fact_wide
WITH c AS (
  SELECT customer_id, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_number) AS frequency, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
  FROM fact_wide WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
), n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1)) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1)) // n AS INTEGER) AS m_score
FROM c, n
