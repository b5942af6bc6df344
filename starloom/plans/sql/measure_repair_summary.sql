WITH p AS (
  SELECT CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS d,
         sls_sales AS raw_amount, sls_price AS raw_price,
         CASE WHEN sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price) OR sls_sales IS NULL
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS amount,
         CASE WHEN sls_price IS NULL OR sls_price <= 0
              THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS price
  FROM crm_sales_details
)
SELECT CAST(year(d) AS INTEGER) AS order_year, count(*) AS lines,
       count(*) FILTER (WHERE amount IS DISTINCT FROM raw_amount) AS amount_changed,
       count(*) FILTER (WHERE price IS DISTINCT FROM raw_price) AS price_changed,
       count(*) FILTER (WHERE amount IS NULL) AS amount_null,
       count(*) FILTER (WHERE price IS NULL) AS price_null
FROM p GROUP BY 1
