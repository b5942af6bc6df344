-- uses: fact_sales, dim_customers
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
       count(DISTINCT f.order_number) AS orders,
       count(*) AS lines
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY 1, 2
