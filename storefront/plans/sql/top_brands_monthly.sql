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
  SELECT brand, month, COUNT(product_id) AS purchase_count
  FROM log WHERE event_type = 'purchase' AND brand IS NOT NULL
  GROUP BY brand, month
),
ranked AS (
  SELECT purchase_count, brand, CAST(RANK() OVER (PARTITION BY month ORDER BY purchase_count DESC) AS INTEGER) AS rank, month
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
