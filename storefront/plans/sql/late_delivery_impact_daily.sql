WITH tagged AS (
  SELECT event_time, event_type, price, false AS late FROM shop_events
  UNION ALL
  SELECT event_time, event_type, price, true FROM late_events
),
log AS (
  SELECT event_type, late, CAST(price AS DECIMAL(18, 2)) AS price,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date
  FROM tagged
),
agg AS (
  SELECT date,
    COUNT(*) FILTER (WHERE NOT late AND event_type IS NOT NULL) AS first_events,
    COUNT(*) FILTER (WHERE late AND event_type IS NOT NULL) AS late_events,
    SUM(price) FILTER (WHERE NOT late AND event_type = 'purchase') AS first_turnover,
    SUM(price) FILTER (WHERE late AND event_type = 'purchase') AS late_turnover
  FROM log GROUP BY date
)
SELECT date, first_events, late_events, first_turnover, late_turnover,
  CASE WHEN first_events + late_events = 0 THEN NULL
       ELSE CAST(late_events AS DOUBLE) / (first_events + late_events) END AS late_share
FROM agg
