WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
)
SELECT 'product_id' AS dimension, CAST(product_id AS VARCHAR) AS value, month, COUNT(product_id) AS purchase_count
FROM log
WHERE event_type = 'purchase' AND product_id IS NOT NULL
GROUP BY product_id, month
UNION ALL
SELECT 'brand' AS dimension, CAST(brand AS VARCHAR) AS value, month, COUNT(product_id) AS purchase_count
FROM log
WHERE event_type = 'purchase' AND brand IS NOT NULL
GROUP BY brand, month
UNION ALL
SELECT 'category_code' AS dimension, CAST(category_code AS VARCHAR) AS value, month, COUNT(product_id) AS purchase_count
FROM log
WHERE event_type = 'purchase' AND category_code IS NOT NULL
GROUP BY category_code, month
