SELECT *, brand IS NOT NULL AS present FROM shop_events
