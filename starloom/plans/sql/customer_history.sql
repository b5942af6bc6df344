SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Unavalable' END AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unavalable' END AS cst_gndr,
       cst_create_date AS valid_from,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) - 1 AS valid_to
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id, cst_create_date
           ORDER BY cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
                    cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
) t
WHERE rn = 1
