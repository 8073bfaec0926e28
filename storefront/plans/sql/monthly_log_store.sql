WITH both_logs AS (
  SELECT *, 1 AS a, 0 AS b FROM shop_events UNION ALL SELECT *, 0, 1 FROM late_events
),
counted AS (
  SELECT event_time, user_id, SUM(a) AS first_n, GREATEST(SUM(a), SUM(b)) AS n
  FROM both_logs
  GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
),
timed AS (SELECT *, try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t FROM counted)
SELECT strftime(t, '%Y-%m') AS month, CAST(SUM(n) AS BIGINT) AS rows, CAST(SUM(n - first_n) AS BIGINT) AS added,
       COUNT(DISTINCT user_id) AS users, MIN(t) AS first_t, MAX(t) AS last_t
FROM timed
GROUP BY ALL
