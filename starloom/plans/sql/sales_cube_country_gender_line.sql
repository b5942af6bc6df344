-- uses: fact_wide
SELECT grouping(country) = 0 AS by_country, grouping(gender) = 0 AS by_gender, grouping(product_line) = 0 AS by_line,
       country, gender, product_line, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines
FROM fact_wide GROUP BY CUBE (country, gender, product_line)
