-- uses: fact_wide
WITH p AS (
  SELECT product_key, any_value(category) AS category, any_value(product_name) AS product_name,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM fact_wide WHERE product_key IS NOT NULL GROUP BY 1
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_key) AS INTEGER) AS rank FROM p)
SELECT category, rank, product_key, product_name, revenue FROM r WHERE rank <= 3
