-- uses: judged_cust_info
SELECT cst_id, cst_key,
       trim(cst_firstname) AS cst_firstname,
       trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Unavalable' END AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unavalable' END AS cst_gndr,
       cst_create_date,
       CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                    cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM (
    SELECT * FROM crm_cust_info
    UNION ALL
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
    FROM judged_cust_info WHERE reason IS NULL
  ) u
  WHERE cst_id IS NOT NULL
) t
WHERE rn = 1
