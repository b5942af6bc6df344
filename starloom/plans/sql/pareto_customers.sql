-- uses: fact_wide
WITH c AS (
  SELECT customer_id, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM fact_wide WHERE customer_key IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, coalesce(sum(revenue) OVER (ORDER BY revenue DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM c
), t AS (SELECT sum(revenue) AS total FROM c)
SELECT count(*) AS customers, CAST(any_value(t.total) AS BIGINT) AS total_revenue,
       count(*) FILTER (WHERE before < 0.8 * t.total) AS top_customers,
       (count(*) FILTER (WHERE before < 0.8 * t.total)) / count(*) AS top_share
FROM r, t
