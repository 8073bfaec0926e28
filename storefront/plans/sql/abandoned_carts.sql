WITH log AS (
    SELECT *, try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') AS t FROM shop_events
), known AS (
    SELECT * FROM log WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND t IS NOT NULL
), carts AS (
    SELECT user_id, product_id, max(t) AS carted_at FROM known WHERE event_type = 'cart' GROUP BY ALL
)
SELECT c.user_id, c.product_id, c.carted_at,
       (SELECT max(k.price::DECIMAL(18, 2)) FROM known k
        WHERE k.user_id = c.user_id AND k.product_id = c.product_id AND k.t = c.carted_at AND k.event_type = 'cart') AS price
FROM carts c
WHERE NOT EXISTS (
    SELECT 1 FROM known k WHERE k.user_id = c.user_id AND k.product_id = c.product_id
    AND k.event_type IN ('remove_from_cart', 'purchase') AND k.t >= c.carted_at)
