SELECT source_file, line_no, line, CASE WHEN t = '' THEN 'empty' WHEN len(f) != 2 THEN 'field_count' WHEN coalesce(length(nullif(f[1], '')) > 50, false) OR coalesce(length(nullif(f[2], '')) > 50, false) THEN 'too_long' WHEN false THEN 'type' END AS reason,
       nullif(f[1], '') AS cid,
       nullif(f[2], '') AS cntry
FROM (SELECT *, string_split(t, ',') AS f FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM feed_lines
      WHERE line_no > 1 AND lower(string_split(source_file, '/')[-1]) LIKE '%loc_a101%'))
