WITH bought AS (
  SELECT product_id, string_split(category_code, '.') AS parts,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
  WHERE event_type = 'purchase' AND category_code IS NOT NULL
),
levels AS (
  SELECT product_id, month, CAST(level AS INTEGER) AS level,
    array_to_string(list_slice(parts, 1, level), '.') AS category_prefix
  FROM bought, range(1, len(parts) + 1) AS r(level)
)
SELECT level, category_prefix, month, COUNT(product_id) AS purchase_count
FROM levels
GROUP BY level, category_prefix, month
