WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
counts AS (
  SELECT category_code, COUNT(product_id) AS purchase_count
  FROM log WHERE event_type = 'purchase' AND category_code IS NOT NULL
  GROUP BY category_code
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY purchase_count DESC, category_code ASC NULLS LAST) AS INTEGER) AS position, category_code, purchase_count
FROM counts
ORDER BY position
LIMIT 10
