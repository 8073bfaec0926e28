WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
counts AS (
  SELECT product_id, month, COUNT(product_id) AS purchase_count
  FROM log WHERE event_type = 'purchase' AND product_id IS NOT NULL
  GROUP BY product_id, month
),
ranked AS (
  SELECT product_id, month, purchase_count, RANK() OVER (PARTITION BY month ORDER BY purchase_count DESC) AS rank
  FROM counts
  QUALIFY rank <= 50
),
numbered AS (
  SELECT month, product_id, ROW_NUMBER() OVER (PARTITION BY month ORDER BY rank, product_id) AS position
  FROM ranked WHERE month IS NOT NULL
)
SELECT
  CAST(position AS INTEGER) AS position,
  MAX(product_id) FILTER (WHERE month = '2019-10') AS m2019_10,
  MAX(product_id) FILTER (WHERE month = '2019-11') AS m2019_11,
  MAX(product_id) FILTER (WHERE month = '2019-12') AS m2019_12,
  MAX(product_id) FILTER (WHERE month = '2020-01') AS m2020_01,
  MAX(product_id) FILTER (WHERE month = '2020-02') AS m2020_02,
  MAX(product_id) FILTER (WHERE month = '2020-03') AS m2020_03,
  MAX(product_id) FILTER (WHERE month = '2020-04') AS m2020_04
FROM numbered
GROUP BY position
