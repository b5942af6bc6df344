-- uses: fact_wide
WITH act AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM fact_wide WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month,
       CAST((year(act.month) - year(coh.cohort_month)) * 12 + month(act.month) - month(coh.cohort_month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(sizes.cohort_size) AS cohort_size,
       count(*) / any_value(sizes.cohort_size) AS retention
FROM act JOIN coh USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
