-- uses: fact_wide
SELECT CASE grouping(category, subcategory, product_number) WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory'
            WHEN 3 THEN 'category' ELSE 'total' END AS level,
       category, subcategory, product_number,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines
FROM fact_wide GROUP BY ROLLUP (category, subcategory, product_number)
