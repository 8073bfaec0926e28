SELECT
  event_type,
  CASE WHEN event_type = 'view' THEN 1 ELSE 0 END             AS is_view,
  CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END             AS is_cart,
  CASE WHEN event_type = 'remove_from_cart' THEN 1 ELSE 0 END AS is_remove_from_cart,
  CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END         AS is_purchase
FROM shop_events
