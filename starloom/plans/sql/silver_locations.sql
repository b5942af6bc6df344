SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN cntry IS NULL OR trim(cntry) = '' THEN 'Unavalable'
            ELSE cntry END AS cntry,
       CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM erp_loc_a101
