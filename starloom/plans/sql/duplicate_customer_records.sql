WITH c AS (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
g AS (
  SELECT cst_id, count(*) AS records, max(cst_create_date) AS newest_date FROM c GROUP BY 1 HAVING count(*) > 1
),
d AS (
  SELECT cst_id, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM c) GROUP BY 1
)
SELECT g.cst_id, g.records, d.distinct_records, g.newest_date,
       (SELECT count(*) FROM c WHERE c.cst_id = g.cst_id AND (g.newest_date IS NULL OR c.cst_create_date = g.newest_date)) AS tied
FROM g JOIN d USING (cst_id)
