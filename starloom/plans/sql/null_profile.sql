SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS rows, count(*) - count(cst_id) AS nulls,
       0 AS blanks, count(DISTINCT cst_id) AS distinct_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS rows, count(*) - count(cst_key) AS nulls,
       count(*) FILTER (WHERE trim(cst_key) = '') AS blanks, count(DISTINCT cst_key) AS distinct_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS rows, count(*) - count(cst_firstname) AS nulls,
       count(*) FILTER (WHERE trim(cst_firstname) = '') AS blanks, count(DISTINCT cst_firstname) AS distinct_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS rows, count(*) - count(cst_lastname) AS nulls,
       count(*) FILTER (WHERE trim(cst_lastname) = '') AS blanks, count(DISTINCT cst_lastname) AS distinct_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS rows, count(*) - count(cst_marital_status) AS nulls,
       count(*) FILTER (WHERE trim(cst_marital_status) = '') AS blanks, count(DISTINCT cst_marital_status) AS distinct_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS rows, count(*) - count(cst_gndr) AS nulls,
       count(*) FILTER (WHERE trim(cst_gndr) = '') AS blanks, count(DISTINCT cst_gndr) AS distinct_values FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS rows, count(*) - count(cst_create_date) AS nulls,
       0 AS blanks, count(DISTINCT cst_create_date) AS distinct_values FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS rows, count(*) - count(prd_id) AS nulls,
       0 AS blanks, count(DISTINCT prd_id) AS distinct_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS rows, count(*) - count(prd_key) AS nulls,
       count(*) FILTER (WHERE trim(prd_key) = '') AS blanks, count(DISTINCT prd_key) AS distinct_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS rows, count(*) - count(prd_nm) AS nulls,
       count(*) FILTER (WHERE trim(prd_nm) = '') AS blanks, count(DISTINCT prd_nm) AS distinct_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS rows, count(*) - count(prd_cost) AS nulls,
       0 AS blanks, count(DISTINCT prd_cost) AS distinct_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS rows, count(*) - count(prd_line) AS nulls,
       count(*) FILTER (WHERE trim(prd_line) = '') AS blanks, count(DISTINCT prd_line) AS distinct_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS rows, count(*) - count(prd_start_dt) AS nulls,
       0 AS blanks, count(DISTINCT prd_start_dt) AS distinct_values FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS rows, count(*) - count(prd_end_dt) AS nulls,
       0 AS blanks, count(DISTINCT prd_end_dt) AS distinct_values FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS rows, count(*) - count(sls_ord_num) AS nulls,
       count(*) FILTER (WHERE trim(sls_ord_num) = '') AS blanks, count(DISTINCT sls_ord_num) AS distinct_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS rows, count(*) - count(sls_prd_key) AS nulls,
       count(*) FILTER (WHERE trim(sls_prd_key) = '') AS blanks, count(DISTINCT sls_prd_key) AS distinct_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS rows, count(*) - count(sls_cust_id) AS nulls,
       0 AS blanks, count(DISTINCT sls_cust_id) AS distinct_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS rows, count(*) - count(sls_order_dt) AS nulls,
       0 AS blanks, count(DISTINCT sls_order_dt) AS distinct_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS rows, count(*) - count(sls_ship_dt) AS nulls,
       0 AS blanks, count(DISTINCT sls_ship_dt) AS distinct_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS rows, count(*) - count(sls_due_dt) AS nulls,
       0 AS blanks, count(DISTINCT sls_due_dt) AS distinct_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS rows, count(*) - count(sls_sales) AS nulls,
       0 AS blanks, count(DISTINCT sls_sales) AS distinct_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS rows, count(*) - count(sls_quantity) AS nulls,
       0 AS blanks, count(DISTINCT sls_quantity) AS distinct_values FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS rows, count(*) - count(sls_price) AS nulls,
       0 AS blanks, count(DISTINCT sls_price) AS distinct_values FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) AS rows, count(*) - count(cid) AS nulls,
       count(*) FILTER (WHERE trim(cid) = '') AS blanks, count(DISTINCT cid) AS distinct_values FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, count(*) AS rows, count(*) - count(bdate) AS nulls,
       0 AS blanks, count(DISTINCT bdate) AS distinct_values FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) AS rows, count(*) - count(gen) AS nulls,
       count(*) FILTER (WHERE trim(gen) = '') AS blanks, count(DISTINCT gen) AS distinct_values FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) AS rows, count(*) - count(cid) AS nulls,
       count(*) FILTER (WHERE trim(cid) = '') AS blanks, count(DISTINCT cid) AS distinct_values FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) AS rows, count(*) - count(cntry) AS nulls,
       count(*) FILTER (WHERE trim(cntry) = '') AS blanks, count(DISTINCT cntry) AS distinct_values FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls,
       count(*) FILTER (WHERE trim(id) = '') AS blanks, count(DISTINCT id) AS distinct_values FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) AS rows, count(*) - count(cat) AS nulls,
       count(*) FILTER (WHERE trim(cat) = '') AS blanks, count(DISTINCT cat) AS distinct_values FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS rows, count(*) - count(subcat) AS nulls,
       count(*) FILTER (WHERE trim(subcat) = '') AS blanks, count(DISTINCT subcat) AS distinct_values FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) AS rows, count(*) - count(maintenance) AS nulls,
       count(*) FILTER (WHERE trim(maintenance) = '') AS blanks, count(DISTINCT maintenance) AS distinct_values FROM erp_px_cat_g1v2
