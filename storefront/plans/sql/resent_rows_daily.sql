WITH first_rows AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
    COUNT(*) AS n_first
  FROM shop_events
  GROUP BY ALL
),
late_rows AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    COUNT(*) AS n_late
  FROM late_events
  GROUP BY ALL
),
matched AS (
  SELECT l.date, l.n_late, LEAST(l.n_late, COALESCE(f.n_first, 0)) AS resent
  FROM late_rows l LEFT JOIN first_rows f
    ON  l.event_time IS NOT DISTINCT FROM f.event_time
    AND l.event_type IS NOT DISTINCT FROM f.event_type
    AND l.product_id IS NOT DISTINCT FROM f.product_id
    AND l.category_id IS NOT DISTINCT FROM f.category_id
    AND l.category_code IS NOT DISTINCT FROM f.category_code
    AND l.brand IS NOT DISTINCT FROM f.brand
    AND l.price IS NOT DISTINCT FROM f.price
    AND l.user_id IS NOT DISTINCT FROM f.user_id
    AND l.user_session IS NOT DISTINCT FROM f.user_session
)
SELECT date, CAST(SUM(n_late) AS BIGINT) AS late_rows, CAST(SUM(resent) AS BIGINT) AS resent_rows,
  CAST(SUM(resent) AS DOUBLE) / SUM(n_late) AS resent_share
FROM matched
GROUP BY date
