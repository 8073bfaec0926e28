WITH bought AS (
    SELECT DISTINCT user_id, product_id FROM shop_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
), shared AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL
), placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, other_product_id) AS INT) AS position FROM shared
)
SELECT product_id, position, other_product_id, shared_buyers, buyers
FROM placed JOIN (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id) USING (product_id)
WHERE position <= 10
