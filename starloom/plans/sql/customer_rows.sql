-- uses: silver_customers, silver_demographics, silver_locations
WITH born AS (SELECT upper(rtrim(cid)) AS number, bdate, gen FROM silver_demographics),
     lives AS (SELECT upper(rtrim(cid)) AS number, cntry FROM silver_locations),
     known AS (SELECT *, upper(rtrim(cst_key)) AS number FROM silver_customers)
SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
       cntry AS country, coalesce(nullif(cst_gndr, 'Unavailable'), gen, 'Unavailable') AS gender,
       cst_marital_status AS marital_status, bdate AS birth_date, cst_create_date AS create_date
FROM known LEFT JOIN born USING (number) LEFT JOIN lives USING (number)
