-- uses: silver_sales
SELECT sls_ord_num, min(sls_cust_id) AS customer_id, min(sls_order_dt) AS order_date, count(*) AS lines,
       CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS quantity, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS amount,
       count(DISTINCT upper(rtrim(sls_prd_key))) AS products
FROM silver_sales GROUP BY 1
