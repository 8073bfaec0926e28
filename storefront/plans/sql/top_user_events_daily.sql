WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
rollup AS (
  SELECT user_id, date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log
  GROUP BY user_id, date
),
long AS (
  UNPIVOT rollup ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
best AS (SELECT metric, date, MAX(value) AS top FROM long GROUP BY metric, date)
SELECT l.metric, l.user_id, l.value, l.date
FROM long l JOIN best b ON l.metric = b.metric AND l.date IS NOT DISTINCT FROM b.date
WHERE l.value = b.top
