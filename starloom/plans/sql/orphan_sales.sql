-- uses: silver_sales, customer_rows, product_rows
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt AS order_date,
       CASE WHEN NOT hc AND NOT hp THEN 'both' WHEN NOT hc THEN 'customer' ELSE 'product' END AS missing
FROM (
  SELECT s.*,
         EXISTS (SELECT 1 FROM customer_rows c WHERE c.customer_id = s.sls_cust_id) AS hc,
         EXISTS (SELECT 1 FROM product_rows p WHERE upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key))) AS hp
  FROM silver_sales s
) t
WHERE NOT hc OR NOT hp
