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
  SELECT user_id, date, COUNT(event_type) AS num_events
  FROM log GROUP BY user_id, date
),
events_board AS (
  SELECT r.user_id, r.date, r.num_events AS value
  FROM rollup r JOIN (SELECT date, MAX(num_events) AS top FROM rollup GROUP BY date) b
    ON r.date IS NOT DISTINCT FROM b.date
  WHERE r.num_events = b.top
),
spend AS (
  SELECT user_id, date, SUM(price) AS spending
  FROM log WHERE event_type = 'purchase' GROUP BY user_id, date
),
spending_board AS (
  SELECT s.user_id, s.date, s.spending AS value
  FROM spend s JOIN (SELECT date, MAX(spending) AS top FROM spend GROUP BY date) b
    ON s.date IS NOT DISTINCT FROM b.date
  WHERE s.spending IS NOT DISTINCT FROM b.top
)
SELECT 'events' AS board, user_id, COUNT(*) AS wins FROM events_board GROUP BY user_id
UNION ALL
SELECT 'spending', user_id, COUNT(*) FROM spending_board GROUP BY user_id
