-- uses: fact_wide
WITH a AS (
  SELECT *, year(order_date) - year(birth_date)
            - CASE WHEN month(order_date) < month(birth_date)
                     OR (month(order_date) = month(birth_date) AND day(order_date) < day(birth_date)) THEN 1 ELSE 0 END AS age
  FROM fact_wide WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
)
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CASE WHEN birth_date IS NULL OR birth_date > order_date THEN 'unknown'
            WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       count(DISTINCT customer_id) AS customers, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM a GROUP BY 1, 2
