-- uses: fact_wide
WITH c AS (
  SELECT country, customer_id, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM fact_wide WHERE customer_key IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank FROM c
)
SELECT country, rank, customer_id, revenue FROM r WHERE rank <= 5
