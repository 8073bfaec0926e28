WITH log AS (
    SELECT * REPLACE (price::DECIMAL(18, 2) AS price), try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') AS t
    FROM shop_events WHERE product_id IS NOT NULL
)
SELECT product_id,
       first(category_id ORDER BY t DESC NULLS LAST, category_id DESC) FILTER (category_id IS NOT NULL) AS category_id,
       first(category_code ORDER BY t DESC NULLS LAST, category_code DESC) FILTER (category_code IS NOT NULL) AS category_code,
       first(brand ORDER BY t DESC NULLS LAST, brand DESC) FILTER (brand IS NOT NULL) AS brand,
       first(price ORDER BY t DESC NULLS LAST, price DESC) FILTER (price IS NOT NULL) AS price,
       min(t) AS first_seen, max(t) AS last_seen
FROM log GROUP BY product_id
