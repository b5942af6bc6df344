WITH f AS (
  SELECT source_file, count(*) - 1 AS data_lines,
         max(CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') END) AS header
  FROM feed_lines GROUP BY 1
), k AS (
  SELECT *, lower(string_split(source_file, '/')[-1]) AS base FROM f
), e AS (
  SELECT *,
    CASE WHEN base LIKE '%cust_info%' THEN 'cust_info' WHEN base LIKE '%prd_info%' THEN 'prd_info'
         WHEN base LIKE '%sales_details%' THEN 'sales_details' WHEN base LIKE '%cust_az12%' THEN 'CUST_AZ12'
         WHEN base LIKE '%loc_a101%' THEN 'LOC_A101' WHEN base LIKE '%px_cat_g1v2%' THEN 'PX_CAT_G1V2' END AS feed
  FROM k
)
SELECT source_file, feed, header,
  coalesce(array_to_string(list_transform(string_split(header, ','), lambda x: lower(trim(x))), ',') =
    CASE feed
      WHEN 'cust_info' THEN 'cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date'
      WHEN 'prd_info' THEN 'prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt'
      WHEN 'sales_details' THEN 'sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price'
      WHEN 'CUST_AZ12' THEN 'cid,bdate,gen'
      WHEN 'LOC_A101' THEN 'cid,cntry'
      WHEN 'PX_CAT_G1V2' THEN 'id,cat,subcat,maintenance'
    END, false) AS header_ok,
  CAST(data_lines AS BIGINT) AS data_lines
FROM e
