-- uses: silver_products
WITH g AS (
  SELECT upper(rtrim(prd_key)) AS product_number, upper(prd_cat) AS prd_cat, min(prd_start_dt) AS first_start,
         count(*) AS versions, bool_or(prd_end_dt IS NULL) AS open
  FROM silver_products WHERE prd_key IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM g WHERE product_number IN (SELECT product_number FROM g GROUP BY 1 HAVING count(*) > 1)
