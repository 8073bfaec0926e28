WITH log AS (
  SELECT product_id, CAST(price AS DECIMAL(18, 2)) AS price,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
  WHERE product_id IS NOT NULL AND price IS NOT NULL
)
SELECT product_id, month, MIN(price) AS min_price, MAX(price) AS max_price,
  MAX(price) - MIN(price) AS spread,
  CAST(AVG(price) AS DECIMAL(22, 6)) AS mean_price,
  COUNT(*) AS events
FROM log
GROUP BY product_id, month
