WITH words(word, label) AS (VALUES ('M', 'Male'), ('MALE', 'Male'), ('F', 'Female'), ('FEMALE', 'Female'))
SELECT regexp_replace(cid, '^nas', '', 'i') AS cid,
       if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
       coalesce(label, 'Unavailable') AS gen,
       CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM erp_cust_az12 LEFT JOIN words ON word = upper(trim(gen))
