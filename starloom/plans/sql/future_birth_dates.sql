SELECT cid, CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cleaned_cid, bdate
FROM erp_cust_az12 WHERE bdate > DATE '2025-01-01'
