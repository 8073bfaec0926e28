WITH log AS (
  SELECT event_type,
    hour(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S')) AS hour
  FROM shop_events
)
SELECT CAST(hour AS INTEGER) AS hour,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
FROM log
GROUP BY hour
