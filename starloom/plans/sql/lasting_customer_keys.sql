-- uses: read_customer_feed
SELECT cst_id, row_number() OVER (ORDER BY since, cst_id) AS customer_key,
       CASE since WHEN 0 THEN 'first_load' ELSE 'delivery' END AS added_by
FROM (
  SELECT cst_id, min(since) AS since
  FROM (SELECT cst_id, 0 AS since FROM crm_cust_info UNION ALL SELECT cst_id, 1 FROM read_customer_feed)
  WHERE cst_id IS NOT NULL GROUP BY cst_id
)
