WITH log AS (
    SELECT *, try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') AS t,
           list_position(['view', 'cart', 'remove_from_cart', 'purchase'], event_type) AS place
    FROM shop_events WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase') AND user_session IS NOT NULL
), sessions AS (
    SELECT min(t)::DATE AS date, string_agg(event_type, '>' ORDER BY t, place) AS path
    FROM log WHERE t IS NOT NULL GROUP BY user_session
), paths AS (SELECT date, path, count(*) AS sessions FROM sessions GROUP BY ALL)
SELECT date, path, sessions, rank() OVER (PARTITION BY date ORDER BY sessions DESC)::INT AS rank FROM paths
