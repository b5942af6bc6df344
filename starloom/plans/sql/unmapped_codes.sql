SELECT 'cst_marital_status' AS column_name, cst_marital_status AS raw_value, count(*) AS rows
FROM crm_cust_info WHERE coalesce(upper(trim(cst_marital_status)) NOT IN ('M', 'S'), true) GROUP BY 2
UNION ALL
SELECT 'cst_gndr', cst_gndr, count(*) FROM crm_cust_info
WHERE coalesce(upper(trim(cst_gndr)) NOT IN ('M', 'F'), true) GROUP BY 2
UNION ALL
SELECT 'prd_line', prd_line, count(*) FROM crm_prd_info
WHERE coalesce(upper(trim(prd_line)) NOT IN ('M', 'R', 'S', 'T'), true) GROUP BY 2
UNION ALL
SELECT 'gen', gen, count(*) FROM erp_cust_az12
WHERE coalesce(upper(trim(gen)) NOT IN ('M', 'MALE', 'F', 'FEMALE'), true) GROUP BY 2
