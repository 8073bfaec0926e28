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
  SELECT product_id, month, COUNT(product_id) AS purchase_count
  FROM log WHERE event_type = 'purchase' AND product_id IS NOT NULL
  GROUP BY product_id, month
),
ranked AS (
  SELECT product_id, month, purchase_count, RANK() OVER (PARTITION BY month ORDER BY purchase_count DESC) AS rank
  FROM counts
  QUALIFY rank <= 50
),
months AS (SELECT COUNT(DISTINCT month) AS n FROM ranked WHERE month IS NOT NULL)
SELECT product_id, COUNT(DISTINCT month) AS months_ranked
FROM ranked WHERE month IS NOT NULL
GROUP BY product_id
HAVING COUNT(DISTINCT month) = (SELECT n FROM months)
