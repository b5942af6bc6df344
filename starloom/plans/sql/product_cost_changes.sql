-- uses: silver_products
WITH h AS (
  SELECT upper(rtrim(prd_key)) AS product_number, prd_id, prd_start_dt, prd_cost,
         lag(prd_cost) OVER w AS prev_cost, lag(prd_id) OVER w AS prev_prd_id,
         count(*) OVER (PARTITION BY upper(rtrim(prd_key)) ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
                        prd_cat ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST,
                        prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS pos
  FROM silver_products
  WHERE prd_key IS NOT NULL
  WINDOW w AS (PARTITION BY upper(rtrim(prd_key)) ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
               prd_cat ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST,
               prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST)
)
SELECT product_number, prd_id, prd_start_dt, prev_cost, prd_cost, prd_cost - prev_cost AS change,
       CASE WHEN prev_cost != 0 THEN (prd_cost - prev_cost) / prev_cost END AS change_pct
FROM h WHERE pos > 1 AND prd_cost != prev_cost
