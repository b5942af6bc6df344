-- uses: fact_sales, dim_customers, dim_products
SELECT f.*, c.customer_id, c.country, c.gender, c.birth_date,
       p.category, p.subcategory, p.product_number, p.product_name, p.product_line, p.maintenance, p.product_cost
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
