WITH log AS (
  SELECT
    event_type, user_session,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date
  FROM shop_events
),
per_session AS (
  SELECT date, user_session,
    bool_or(event_type = 'view') AS v,
    bool_or(event_type = 'cart') AS c,
    bool_or(event_type = 'purchase') AS p
  FROM log WHERE user_session IS NOT NULL
  GROUP BY date, user_session
)
SELECT date,
  COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE coalesce(v, false)) AS viewed,
  COUNT(*) FILTER (WHERE coalesce(c, false)) AS carted,
  COUNT(*) FILTER (WHERE coalesce(p, false)) AS purchased,
  CASE WHEN COUNT(*) FILTER (WHERE coalesce(v, false)) = 0 THEN NULL
       ELSE CAST(COUNT(*) FILTER (WHERE coalesce(c, false)) AS DOUBLE) / COUNT(*) FILTER (WHERE coalesce(v, false)) END AS view_to_cart,
  CASE WHEN COUNT(*) FILTER (WHERE coalesce(c, false)) = 0 THEN NULL
       ELSE CAST(COUNT(*) FILTER (WHERE coalesce(p, false)) AS DOUBLE) / COUNT(*) FILTER (WHERE coalesce(c, false)) END AS cart_to_purchase
FROM per_session
GROUP BY date
