SELECT source_file, regexp_replace(line, '\r$', '') AS line, count(*) AS copies,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM feed_lines
WHERE line_no > 1 AND regexp_replace(line, '\r$', '') != ''
GROUP BY 1, 2 HAVING count(*) >= 2
