-- uses: silver_customers, silver_demographics, silver_locations
SELECT count(*) AS customers,
       count(*) FILTER (WHERE hd) AS with_demographics,
       count(*) FILTER (WHERE hl) AS with_location,
       count(*) FILTER (WHERE hd AND hl) AS with_both,
       (SELECT count(*) FROM silver_demographics d WHERE NOT EXISTS
          (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(d.cid)))) AS demographics_orphans,
       (SELECT count(*) FROM silver_locations l WHERE NOT EXISTS
          (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(l.cid)))) AS location_orphans
FROM (
  SELECT EXISTS (SELECT 1 FROM silver_demographics d WHERE upper(rtrim(d.cid)) = upper(rtrim(c.cst_key))) AS hd,
         EXISTS (SELECT 1 FROM silver_locations l WHERE upper(rtrim(l.cid)) = upper(rtrim(c.cst_key))) AS hl
  FROM silver_customers c
) t
