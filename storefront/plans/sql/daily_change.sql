WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
daily AS (
  SELECT date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events,
  SUM(price) FILTER (WHERE event_type = 'purchase') AS turnover
  FROM log WHERE date IS NOT NULL GROUP BY date
),
monthly AS (
  SELECT month,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events,
  SUM(price) FILTER (WHERE event_type = 'purchase') AS turnover
  FROM log WHERE month IS NOT NULL GROUP BY month
),
series AS (
  SELECT 'day' AS grain, metric, date AS period_start, CAST(value AS DECIMAL(28, 2)) AS value
  FROM (UNPIVOT (SELECT date, num_views, num_carts, num_remove_from_carts, num_purchases, num_events FROM daily)
        ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events INTO NAME metric VALUE value)
  UNION ALL
  SELECT 'day', 'turnover', date, CAST(turnover AS DECIMAL(28, 2)) FROM daily WHERE num_purchases > 0
  UNION ALL
  SELECT 'month', metric, CAST(strptime(month, '%Y-%m') AS DATE), CAST(value AS DECIMAL(28, 2))
  FROM (UNPIVOT (SELECT month, num_views, num_carts, num_remove_from_carts, num_purchases, num_events FROM monthly)
        ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events INTO NAME metric VALUE value)
  UNION ALL
  SELECT 'month', 'turnover', CAST(strptime(month, '%Y-%m') AS DATE), CAST(turnover AS DECIMAL(28, 2)) FROM monthly WHERE num_purchases > 0
),
days AS (SELECT metric, period_start AS date, value FROM series WHERE grain = 'day')
SELECT d.metric, d.date, d.value, p.value AS prev_value,
  CASE WHEN p.value IS NULL OR p.value = 0 OR d.value IS NULL THEN NULL
       ELSE CAST(d.value - p.value AS DOUBLE) / CAST(p.value AS DOUBLE) END AS change
FROM days d LEFT JOIN days p ON p.metric = d.metric AND p.date = d.date - INTERVAL 1 DAY
