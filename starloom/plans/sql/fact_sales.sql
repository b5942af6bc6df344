-- uses: silver_sales, dim_customers, dim_products
SELECT s.sls_ord_num AS order_number, c.customer_key, p.product_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_price AS price,
       s.sls_quantity AS quantity, s.sls_sales AS sales_amount
FROM silver_sales s
LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
LEFT JOIN dim_products p ON upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key))
