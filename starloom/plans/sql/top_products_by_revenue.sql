-- uses: fact_wide
WITH p AS (
  SELECT product_key, any_value(product_number) AS product_number, any_value(product_name) AS product_name,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM fact_wide WHERE product_key IS NOT NULL GROUP BY 1
), r AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_key) AS INTEGER) AS rank FROM p)
SELECT rank, product_key, product_number, product_name, revenue FROM r WHERE rank <= 10
