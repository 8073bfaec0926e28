SELECT * FROM shop_events
UNION ALL
SELECT * FROM late_events
