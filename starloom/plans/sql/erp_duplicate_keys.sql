-- uses: silver_demographics, silver_locations
SELECT 'demographics' AS source, upper(rtrim(cid)) AS match_key, count(*) AS row_count,
       count(DISTINCT (bdate, gen)) AS distinct_values
FROM silver_demographics WHERE cid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'locations', upper(rtrim(cid)), count(*), count(DISTINCT ROW(cntry))
FROM silver_locations WHERE cid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
