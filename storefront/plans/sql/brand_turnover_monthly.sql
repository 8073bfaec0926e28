WITH log AS (
  SELECT
    event_type, brand, CAST(price AS DECIMAL(18, 2)) AS price,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
money AS (
  SELECT month, brand, SUM(price) AS turnover
  FROM log WHERE event_type = 'purchase' AND brand IS NOT NULL
  GROUP BY month, brand
)
SELECT month, brand, turnover,
  CAST(RANK() OVER (PARTITION BY month ORDER BY turnover DESC NULLS LAST) AS INTEGER) AS rank
FROM money
