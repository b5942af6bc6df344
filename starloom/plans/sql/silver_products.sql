SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS prd_cat,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'T' THEN 'Touring'
            WHEN 'S' THEN 'Other Sales' ELSE 'Unavalable' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
              PARTITION BY upper(rtrim(prd_key))
              ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
                       prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                       prd_end_dt ASC NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
       CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM crm_prd_info
