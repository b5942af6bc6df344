SELECT 'crm_cust_info' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM crm_cust_info GROUP BY ALL)
UNION ALL
SELECT 'crm_prd_info' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM crm_prd_info GROUP BY ALL)
UNION ALL
SELECT 'crm_sales_details' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM crm_sales_details GROUP BY ALL)
UNION ALL
SELECT 'erp_cust_az12' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM erp_cust_az12 GROUP BY ALL)
UNION ALL
SELECT 'erp_loc_a101' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM erp_loc_a101 GROUP BY ALL)
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM erp_px_cat_g1v2 GROUP BY ALL)
