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
)
SELECT u.file_name, u.line_no,
  try_strptime(substr(CASE WHEN list_position(h.header, 'event_time') IS NOT NULL THEN u.vals[list_position(h.header, 'event_time')] END, 1, 19), '%Y-%m-%d %H:%M:%S') AS event_time,
  CASE WHEN list_position(h.header, 'event_type') IS NOT NULL THEN u.vals[list_position(h.header, 'event_type')] END AS event_type,
  CASE WHEN regexp_matches(CASE WHEN list_position(h.header, 'product_id') IS NOT NULL THEN u.vals[list_position(h.header, 'product_id')] END, '^[+-]?[0-9]+$') THEN TRY_CAST(CASE WHEN list_position(h.header, 'product_id') IS NOT NULL THEN u.vals[list_position(h.header, 'product_id')] END AS BIGINT) END AS product_id,
  CASE WHEN regexp_matches(CASE WHEN list_position(h.header, 'category_id') IS NOT NULL THEN u.vals[list_position(h.header, 'category_id')] END, '^[+-]?[0-9]+$') THEN TRY_CAST(CASE WHEN list_position(h.header, 'category_id') IS NOT NULL THEN u.vals[list_position(h.header, 'category_id')] END AS BIGINT) END AS category_id,
  CASE WHEN list_position(h.header, 'category_code') IS NOT NULL THEN u.vals[list_position(h.header, 'category_code')] END AS category_code,
  CASE WHEN list_position(h.header, 'brand') IS NOT NULL THEN u.vals[list_position(h.header, 'brand')] END AS brand,
  CASE WHEN regexp_matches(CASE WHEN list_position(h.header, 'price') IS NOT NULL THEN u.vals[list_position(h.header, 'price')] END, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(CASE WHEN list_position(h.header, 'price') IS NOT NULL THEN u.vals[list_position(h.header, 'price')] END AS DECIMAL(18, 2)) END AS price,
  CASE WHEN regexp_matches(CASE WHEN list_position(h.header, 'user_id') IS NOT NULL THEN u.vals[list_position(h.header, 'user_id')] END, '^[+-]?[0-9]+$') THEN TRY_CAST(CASE WHEN list_position(h.header, 'user_id') IS NOT NULL THEN u.vals[list_position(h.header, 'user_id')] END AS BIGINT) END AS user_id,
  CASE WHEN list_position(h.header, 'user_session') IS NOT NULL THEN u.vals[list_position(h.header, 'user_session')] END AS user_session
FROM unquoted u JOIN headers h USING (file_name)
WHERE u.line_no > 1 AND u.text <> '' AND len(u.fields) = len(h.header)
