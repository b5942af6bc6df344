-- uses: judged_sales_details
SELECT source_file, line_no, sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CASE WHEN sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price) OR sls_sales IS NULL
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price
FROM judged_sales_details WHERE reason IS NULL
