SELECT source_file, line_no, line, CASE WHEN t = '' THEN 'empty' WHEN len(f) != 7 THEN 'field_count' WHEN coalesce(length(nullif(f[2], '')) > 50, false) OR coalesce(length(nullif(f[3], '')) > 50, false) OR coalesce(length(nullif(f[5], '')) > 50, false) THEN 'too_long' WHEN (nullif(f[1], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[1], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[1], '') AS BIGINT) END) IS NULL) OR (nullif(f[4], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[4], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[4], '') AS INTEGER) END) IS NULL) OR (nullif(f[6], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[6], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(nullif(f[6], '') AS TIMESTAMP) END) IS NULL) OR (nullif(f[7], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[7], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(nullif(f[7], '') AS TIMESTAMP) END) IS NULL) THEN 'type' END AS reason,
       CASE WHEN regexp_matches(nullif(f[1], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[1], '') AS BIGINT) END AS prd_id,
       nullif(f[2], '') AS prd_key,
       nullif(f[3], '') AS prd_nm,
       CASE WHEN regexp_matches(nullif(f[4], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[4], '') AS INTEGER) END AS prd_cost,
       nullif(f[5], '') AS prd_line,
       CASE WHEN regexp_matches(nullif(f[6], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(nullif(f[6], '') AS TIMESTAMP) END AS prd_start_dt,
       CASE WHEN regexp_matches(nullif(f[7], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(nullif(f[7], '') AS TIMESTAMP) END AS prd_end_dt
FROM (SELECT *, string_split(t, ',') AS f FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM feed_lines
      WHERE line_no > 1 AND lower(string_split(source_file, '/')[-1]) LIKE '%prd_info%'))
