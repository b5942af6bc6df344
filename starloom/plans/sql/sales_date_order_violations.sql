-- uses: silver_sales
SELECT sls_ord_num, sls_prd_key, sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       coalesce(sls_ship_dt < sls_order_dt, false) AS ship_before_order,
       coalesce(sls_due_dt < sls_order_dt, false) AS due_before_order
FROM silver_sales
WHERE coalesce(sls_ship_dt < sls_order_dt, false) OR coalesce(sls_due_dt < sls_order_dt, false)
