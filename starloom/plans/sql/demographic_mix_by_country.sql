-- uses: dim_customers
SELECT country, gender, marital_status, count(DISTINCT customer_id) AS customers, count(*) AS rows
FROM dim_customers GROUP BY 1, 2, 3
