WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
rollup AS (SELECT user_id, date, COUNT(event_type) AS num_events FROM log GROUP BY user_id, date)
SELECT user_id, MAX(num_events) AS max_daily_events, MAX(num_events) / 1440.0 AS events_per_minute,
  COUNT(date) AS active_days
FROM rollup GROUP BY user_id
