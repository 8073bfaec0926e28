SELECT * FROM shop_events WHERE event_type = 'purchase'
