-- uses: dim_products, silver_sales
SELECT product_key, product_number, product_name, category, product_startdate
FROM dim_products d
WHERE NOT EXISTS (SELECT 1 FROM silver_sales s WHERE upper(rtrim(s.sls_prd_key)) = upper(rtrim(d.product_number)))
