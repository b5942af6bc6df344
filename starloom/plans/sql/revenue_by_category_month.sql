-- uses: fact_wide
SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, count(*) AS lines
FROM fact_wide GROUP BY 1, 2
