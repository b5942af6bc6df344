SELECT source_file, line_no, line, CASE WHEN t = '' THEN 'empty' WHEN len(f) != 7 THEN 'field_count' WHEN coalesce(length(nullif(f[2], '')) > 50, false) OR coalesce(length(nullif(f[3], '')) > 50, false) OR coalesce(length(nullif(f[4], '')) > 50, false) OR coalesce(length(nullif(f[5], '')) > 50, false) OR coalesce(length(nullif(f[6], '')) > 50, false) THEN 'too_long' WHEN (nullif(f[1], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[1], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[1], '') AS BIGINT) END) IS NULL) OR (nullif(f[7], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[7], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(nullif(f[7], '') AS DATE) END) IS NULL) THEN 'type' END AS reason,
       CASE WHEN regexp_matches(nullif(f[1], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[1], '') AS BIGINT) END AS cst_id,
       nullif(f[2], '') AS cst_key,
       nullif(f[3], '') AS cst_firstname,
       nullif(f[4], '') AS cst_lastname,
       nullif(f[5], '') AS cst_marital_status,
       nullif(f[6], '') AS cst_gndr,
       CASE WHEN regexp_matches(nullif(f[7], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(nullif(f[7], '') AS DATE) END AS cst_create_date
FROM (SELECT *, string_split(t, ',') AS f FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM feed_lines
      WHERE line_no > 1 AND lower(string_split(source_file, '/')[-1]) LIKE '%cust_info%'))
