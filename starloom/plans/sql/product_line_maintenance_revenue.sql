-- uses: fact_wide
SELECT product_line, maintenance, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines,
       count(DISTINCT product_key) AS products
FROM fact_wide GROUP BY 1, 2
