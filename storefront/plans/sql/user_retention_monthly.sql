WITH pairs AS (
  SELECT DISTINCT user_id,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
cohorts AS (
  SELECT user_id, month, MIN(month) OVER (PARTITION BY user_id) AS cohort
  FROM pairs WHERE month IS NOT NULL
)
SELECT cohort, month,
  CAST(date_diff('month', CAST(strptime(cohort, '%Y-%m') AS DATE), CAST(strptime(month, '%Y-%m') AS DATE)) AS INTEGER) AS months_since,
  COUNT(*) AS active_users
FROM cohorts
GROUP BY cohort, month
