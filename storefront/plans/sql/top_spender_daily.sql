WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
spend AS (
  SELECT user_id, date, SUM(price) AS spending
  FROM log WHERE event_type = 'purchase'
  GROUP BY user_id, date
),
best AS (SELECT date, MAX(spending) AS top FROM spend GROUP BY date)
SELECT s.user_id, s.spending, s.date
FROM spend s JOIN best b ON s.date IS NOT DISTINCT FROM b.date
WHERE s.spending IS NOT DISTINCT FROM b.top
