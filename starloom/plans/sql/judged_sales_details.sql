SELECT source_file, line_no, line, CASE WHEN t = '' THEN 'empty' WHEN len(f) != 9 THEN 'field_count' WHEN coalesce(length(nullif(f[1], '')) > 50, false) OR coalesce(length(nullif(f[2], '')) > 50, false) THEN 'too_long' WHEN (nullif(f[3], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[3], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[3], '') AS BIGINT) END) IS NULL) OR (nullif(f[4], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[4], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[4], '') AS INTEGER) END) IS NULL) OR (nullif(f[5], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[5], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[5], '') AS INTEGER) END) IS NULL) OR (nullif(f[6], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[6], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[6], '') AS INTEGER) END) IS NULL) OR (nullif(f[7], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[7], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[7], '') AS INTEGER) END) IS NULL) OR (nullif(f[8], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[8], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[8], '') AS INTEGER) END) IS NULL) OR (nullif(f[9], '') IS NOT NULL AND (CASE WHEN regexp_matches(nullif(f[9], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[9], '') AS INTEGER) END) IS NULL) THEN 'type' END AS reason,
       nullif(f[1], '') AS sls_ord_num,
       nullif(f[2], '') AS sls_prd_key,
       CASE WHEN regexp_matches(nullif(f[3], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[3], '') AS BIGINT) END AS sls_cust_id,
       CASE WHEN regexp_matches(nullif(f[4], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[4], '') AS INTEGER) END AS sls_order_dt,
       CASE WHEN regexp_matches(nullif(f[5], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[5], '') AS INTEGER) END AS sls_ship_dt,
       CASE WHEN regexp_matches(nullif(f[6], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[6], '') AS INTEGER) END AS sls_due_dt,
       CASE WHEN regexp_matches(nullif(f[7], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[7], '') AS INTEGER) END AS sls_sales,
       CASE WHEN regexp_matches(nullif(f[8], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[8], '') AS INTEGER) END AS sls_quantity,
       CASE WHEN regexp_matches(nullif(f[9], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(f[9], '') AS INTEGER) END AS sls_price
FROM (SELECT *, string_split(t, ',') AS f FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM feed_lines
      WHERE line_no > 1 AND lower(string_split(source_file, '/')[-1]) LIKE '%sales_details%'))
