SELECT sls_ord_num, sls_prd_key, sls_cust_id, column_name, raw_value
FROM (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'sls_order_dt' AS column_name, sls_order_dt AS raw_value FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'sls_due_dt', sls_due_dt FROM crm_sales_details
) t
WHERE raw_value BETWEEN 10000000 AND 99999999 AND try_strptime(CAST(raw_value AS VARCHAR), '%Y%m%d') IS NULL
