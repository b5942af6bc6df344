-- uses: fact_wide
WITH p AS (
  SELECT product_key, any_value(product_number) AS product_number, any_value(product_cost) AS product_cost,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM fact_wide WHERE product_key IS NOT NULL GROUP BY 1
)
SELECT product_key, product_number, units, revenue, units * product_cost AS cost,
       revenue - units * product_cost AS margin,
       CASE WHEN revenue != 0 THEN (revenue - units * product_cost) / revenue END AS margin_pct
FROM p
