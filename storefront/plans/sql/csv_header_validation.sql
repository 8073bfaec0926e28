WITH prepared AS (
  SELECT file_name, line_no, line, text,
    regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM log_lines)
),
unquoted AS (
  SELECT *, list_transform(fields, lambda x: CASE
      WHEN x = '' THEN NULL
      WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
      ELSE x END) AS vals
  FROM prepared
),
headers AS (
  SELECT file_name, vals AS header FROM unquoted WHERE line_no = 1
),
required AS (
  SELECT ['event_time', 'event_type', 'product_id', 'category_code', 'brand', 'price', 'user_id'] AS req
),
stats AS (
  SELECT u.file_name,
    COUNT(*) FILTER (WHERE u.line_no > 1 AND u.text <> '') AS data_lines,
    COUNT(*) FILTER (WHERE u.line_no > 1 AND u.text <> '' AND (h.header IS NULL OR len(u.fields) <> len(h.header))) AS bad_lines
  FROM unquoted u LEFT JOIN headers h USING (file_name)
  GROUP BY u.file_name
)
SELECT s.file_name,
  CAST(len(h.header) AS INTEGER) AS header_columns,
  list_filter(r.req, lambda c: NOT list_contains(h.header, c)) AS missing_columns,
  list_filter(h.header, lambda c: NOT list_contains(r.req, c)) AS unused_columns,
  s.data_lines, s.bad_lines
FROM stats s LEFT JOIN headers h USING (file_name), required r
