-- uses: judged_sales_details
SELECT source_file, line_no, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM judged_sales_details WHERE reason IS NULL
