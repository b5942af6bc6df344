-- uses: silver_sales, silver_products
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt AS order_date, s.sls_quantity, s.sls_price,
       p.prd_id, p.prd_cost, CAST(s.sls_quantity AS BIGINT) * p.prd_cost AS line_cost
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(p.prd_key)) = upper(rtrim(s.sls_prd_key))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
