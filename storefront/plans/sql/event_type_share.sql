WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
totals AS (
  SELECT COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events FROM log
),
long AS (
  SELECT 'view' AS event_type, num_views AS count, num_views + num_carts + num_remove_from_carts + num_purchases AS base FROM totals
  UNION ALL SELECT 'cart', num_carts, num_views + num_carts + num_remove_from_carts + num_purchases FROM totals
  UNION ALL SELECT 'remove_from_cart', num_remove_from_carts, num_views + num_carts + num_remove_from_carts + num_purchases FROM totals
  UNION ALL SELECT 'purchase', num_purchases, num_views + num_carts + num_remove_from_carts + num_purchases FROM totals
)
SELECT event_type, count, CASE WHEN base = 0 THEN NULL ELSE CAST(count AS DOUBLE) / base END AS share
FROM long
