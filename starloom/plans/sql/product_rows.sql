-- uses: silver_products, silver_categories
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.prd_cat AS category_id,
       c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_line AS product_line,
       p.prd_cost AS product_cost, p.prd_start_dt AS product_startdate
FROM silver_products p
LEFT JOIN silver_categories c ON upper(rtrim(c.id)) = upper(rtrim(p.prd_cat))
WHERE p.prd_end_dt IS NULL
