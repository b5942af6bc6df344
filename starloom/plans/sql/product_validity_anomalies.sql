-- uses: silver_products
SELECT upper(rtrim(prd_key)) AS product_number, count(*) AS versions,
       count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions,
       count(*) FILTER (WHERE prd_end_dt < prd_start_dt) AS end_before_start,
       count(DISTINCT upper(prd_cat)) AS categories
FROM silver_products GROUP BY 1
HAVING count(*) FILTER (WHERE prd_end_dt IS NULL) != 1
    OR count(*) FILTER (WHERE prd_end_dt < prd_start_dt) > 0
    OR count(DISTINCT upper(prd_cat)) > 1
