-- uses: silver_sales
WITH b AS (
  SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key)) AS product FROM silver_sales WHERE sls_prd_key IS NOT NULL
), n AS (SELECT count(DISTINCT sls_ord_num) AS n FROM b)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders, count(*) / any_value(n.n) AS support
FROM b x JOIN b y ON x.sls_ord_num = y.sls_ord_num AND x.product < y.product, n
GROUP BY 1, 2 HAVING count(*) >= 5
