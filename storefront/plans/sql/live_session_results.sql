WITH log AS (
  SELECT user_session, event_type, TRY_CAST(price AS DECIMAL(18, 2)) AS price,
         try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t
  FROM shop_events
)
SELECT user_session, MIN(t) AS started_at, MAX(t) AS ended_at,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events,
  SUM(price) FILTER (WHERE event_type = 'purchase')       AS spending
FROM log
WHERE user_session IS NOT NULL AND t IS NOT NULL
GROUP BY user_session
