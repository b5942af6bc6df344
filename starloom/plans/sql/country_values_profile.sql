SELECT cntry AS raw_value,
       any_value(CASE WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
                      WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
                      WHEN cntry IS NULL OR trim(cntry) = '' THEN 'Unavalable'
                      ELSE cntry END) AS cleaned,
       count(*) AS rows, count(DISTINCT replace(cid, '-', '')) AS customers
FROM erp_loc_a101 GROUP BY 1
