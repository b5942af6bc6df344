-- uses: fact_wide
WITH m AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_amount) AS revenue
  FROM fact_wide WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
), f AS (SELECT customer_id, min(month) AS first_month FROM m GROUP BY 1)
SELECT month,
       count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) FILTER (WHERE month > first_month) AS returning_customers,
       CAST(coalesce(sum(revenue) FILTER (WHERE month = first_month), 0) AS BIGINT) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE month > first_month), 0) AS BIGINT) AS returning_revenue
FROM m JOIN f USING (customer_id) GROUP BY 1
