SELECT source_file, line_no, line, CASE WHEN t = '' THEN 'empty' WHEN len(f) != 3 THEN 'field_count' WHEN coalesce(length(nullif(f[1], '')) > 50, false) OR coalesce(length(nullif(f[3], '')) > 50, false) THEN 'too_long' WHEN (nullif(f[2], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[2], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(nullif(f[2], '') AS DATE) END) IS NULL) THEN 'type' END AS reason,
       nullif(f[1], '') AS cid,
       CASE WHEN regexp_matches(nullif(f[2], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS bdate,
       nullif(f[3], '') AS gen
FROM (SELECT *, string_split(t, ',') AS f FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM feed_lines
      WHERE line_no > 1 AND lower(string_split(source_file, '/')[-1]) LIKE '%cust_az12%'))
