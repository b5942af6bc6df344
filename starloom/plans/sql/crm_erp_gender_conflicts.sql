-- uses: silver_customers, silver_demographics
SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_customers c JOIN silver_demographics d ON upper(rtrim(d.cid)) = upper(rtrim(c.cst_key))
WHERE c.cst_gndr IN ('Male', 'Female') AND d.gen IN ('Male', 'Female') AND c.cst_gndr != d.gen
