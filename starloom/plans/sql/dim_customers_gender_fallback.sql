SELECT CAST(row_number() OVER (
         ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST,
                  last_name ASC NULLS FIRST, country ASC NULLS FIRST, gender ASC NULLS FIRST,
                  marital_status ASC NULLS FIRST, birth_date ASC NULLS FIRST, create_date ASC NULLS FIRST) AS BIGINT) AS customer_key,
       *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, trim(c.cst_firstname) AS first_name,
         trim(c.cst_lastname) AS last_name,
         CASE WHEN upper(trim(l.cntry)) IN ('US', 'USA') THEN 'United States'
              WHEN upper(trim(l.cntry)) = 'DE' THEN 'Germany'
              WHEN l.cid IS NOT NULL AND (l.cntry IS NULL OR trim(l.cntry) = '') THEN 'Unavailable'
              ELSE l.cntry END AS country,
         CASE WHEN upper(trim(c.cst_gndr)) = 'M' THEN 'Male' WHEN upper(trim(c.cst_gndr)) = 'F' THEN 'Female'
              ELSE coalesce(CASE WHEN upper(trim(d.gen)) IN ('M', 'MALE') THEN 'Male'
                                 WHEN upper(trim(d.gen)) IN ('F', 'FEMALE') THEN 'Female'
                                 WHEN d.cid IS NOT NULL THEN 'Unavailable' END, 'Unavailable') END AS gender,
         CASE upper(trim(c.cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Unavailable' END AS marital_status,
         CASE WHEN d.bdate > DATE '2025-01-01' THEN NULL ELSE d.bdate END AS birth_date,
         c.cst_create_date AS create_date
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY cst_id
             ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                      cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL
  ) c
  LEFT JOIN (SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid, bdate, gen FROM erp_cust_az12) d
         ON upper(rtrim(d.cid)) = upper(rtrim(c.cst_key))
  LEFT JOIN (SELECT replace(cid, '-', '') AS cid, cntry FROM erp_loc_a101) l
         ON upper(rtrim(l.cid)) = upper(rtrim(c.cst_key))
  WHERE c.rn = 1
) t
