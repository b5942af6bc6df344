-- uses: dim_customers, silver_sales
SELECT customer_key, customer_id, customer_number, country, create_date
FROM dim_customers d
WHERE NOT EXISTS (SELECT 1 FROM silver_sales s WHERE s.sls_cust_id = d.customer_id)
