WITH both_logs AS (
    SELECT *, 1 AS a, 0 AS b FROM shop_events UNION ALL SELECT *, 0, 1 FROM late_events
), counted AS (
    SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
           greatest(sum(a), sum(b)) AS n
    FROM both_logs GROUP BY ALL
)
SELECT * EXCLUDE (n, i) FROM (SELECT *, unnest(range(n::BIGINT)) AS i FROM counted)
