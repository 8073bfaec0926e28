SELECT 'product_id' AS dimension, COUNT(*) FILTER (WHERE product_id IS NULL) AS null_count FROM shop_events
UNION ALL
SELECT 'brand', COUNT(*) FILTER (WHERE brand IS NULL) FROM shop_events
UNION ALL
SELECT 'category_code', COUNT(*) FILTER (WHERE category_code IS NULL) FROM shop_events
