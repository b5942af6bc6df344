-- uses: fact_sales, silver_sales, dim_customers, dim_products
WITH raw_years AS (
  SELECT year(s.sls_order_dt) AS order_year, r.sls_sales AS raw_sales
  FROM (SELECT *, row_number() OVER () AS n FROM crm_sales_details) r
  JOIN (SELECT *, row_number() OVER () AS n FROM silver_sales) s ON s.n = r.n
),
raw_side AS (SELECT order_year, CAST(coalesce(sum(raw_sales), 0) AS BIGINT) AS raw_amount FROM raw_years GROUP BY 1),
clean_side AS (
  SELECT year(sls_order_dt) AS order_year, count(*) AS lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS cleaned_amount,
         count(*) FILTER (WHERE sls_cust_id IN (SELECT customer_id FROM dim_customers GROUP BY 1 HAVING count(*) > 1)) AS several_customers,
         count(*) FILTER (WHERE upper(rtrim(sls_prd_key)) IN
           (SELECT upper(rtrim(product_number)) FROM dim_products WHERE product_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS several_products
  FROM silver_sales GROUP BY 1
),
fact_side AS (
  SELECT year(order_date) AS order_year, count(*) AS fact_rows, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS fact_amount
  FROM fact_sales GROUP BY 1
)
SELECT c.order_year, lines, raw_amount, cleaned_amount, fact_rows, fact_amount, several_customers, several_products
FROM clean_side c
JOIN raw_side r ON r.order_year IS NOT DISTINCT FROM c.order_year
JOIN fact_side f ON f.order_year IS NOT DISTINCT FROM c.order_year
