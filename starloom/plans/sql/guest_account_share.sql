-- uses: silver_sales
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE sls_cust_id = 1000) AS guest_lines,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(sls_sales) FILTER (WHERE sls_cust_id = 1000), 0) AS BIGINT) AS guest_revenue,
       (count(*) FILTER (WHERE sls_cust_id = 1000)) / count(*) AS guest_line_share
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
