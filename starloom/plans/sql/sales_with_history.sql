-- uses: silver_sales, silver_products, customer_history
WITH numbered AS (SELECT *, row_number() OVER () AS line_id FROM silver_sales),
customers AS (
  SELECT n.line_id, h.cst_key, h.cst_marital_status, h.cst_gndr
  FROM numbered n JOIN (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY valid_from NULLS FIRST) AS version FROM customer_history
  ) h ON h.cst_id = n.sls_cust_id
   AND (h.version = 1 OR h.valid_from <= n.sls_order_dt) AND (h.valid_to IS NULL OR h.valid_to >= n.sls_order_dt)
  WHERE n.sls_order_dt IS NOT NULL
),
products AS (
  SELECT n.line_id, p.prd_id, p.prd_cat, p.prd_cost, p.prd_line,
         row_number() OVER (PARTITION BY n.line_id ORDER BY p.prd_start_dt DESC, p.prd_id DESC NULLS LAST,
                            p.prd_cat DESC NULLS LAST, p.prd_cost DESC NULLS LAST, p.prd_line DESC NULLS LAST) AS rn
  FROM numbered n JOIN silver_products p
    ON upper(rtrim(p.prd_key)) = upper(rtrim(n.sls_prd_key)) AND p.prd_start_dt <= n.sls_order_dt
   AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= n.sls_order_dt)
)
SELECT n.sls_ord_num, n.sls_prd_key, n.sls_cust_id, n.sls_order_dt AS order_date, n.sls_quantity, n.sls_sales,
       c.cst_key, c.cst_marital_status, c.cst_gndr, p.prd_id, p.prd_cat, p.prd_cost, p.prd_line
FROM numbered n
LEFT JOIN customers c ON c.line_id = n.line_id
LEFT JOIN products p ON p.line_id = n.line_id AND p.rn = 1
