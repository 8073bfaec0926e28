WITH timed AS (
    SELECT user_id, try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') AS t FROM shop_events WHERE event_type IS NOT NULL
), spans AS (
    SELECT user_id, t, count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS n
    FROM timed WHERE t IS NOT NULL AND length(t::VARCHAR) = 19
)
SELECT user_id, max(n) AS max_events, min(t) FILTER (n = most) AS burst_start
FROM (SELECT *, max(n) OVER (PARTITION BY user_id) AS most FROM spans) GROUP BY user_id
