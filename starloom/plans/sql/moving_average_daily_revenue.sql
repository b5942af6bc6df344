-- uses: fact_wide
WITH d AS (
  SELECT order_date AS day, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM fact_wide WHERE order_date IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
), filled AS (
  SELECT cal.day, coalesce(d.revenue, 0) AS revenue FROM cal LEFT JOIN d USING (day)
)
SELECT day, revenue, avg(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
