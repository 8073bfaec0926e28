-- Rows of every report: the row count of the query it stores.
SELECT 'turnoverAggByDay' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
)
SELECT SUM(price) AS turnover, date
FROM log
WHERE event_type = 'purchase'
GROUP BY date
) AS q
UNION ALL
SELECT 'turnoverAggByMonth' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
)
SELECT SUM(price) AS turnover, month
FROM log
WHERE event_type = 'purchase'
GROUP BY month
) AS q
UNION ALL
SELECT 'turnoverAgg' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
)
SELECT SUM(price) AS turnover
FROM log
WHERE event_type = 'purchase'
) AS q
UNION ALL
SELECT 'turnoverPerDayHist' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
vals AS (
  SELECT SUM(price) AS value FROM log WHERE event_type = 'purchase' GROUP BY date
),
v AS (SELECT value FROM vals WHERE value IS NOT NULL),
s AS (SELECT MIN(value) AS lo, MAX(value) AS hi, CASE WHEN MIN(value) = MAX(value) THEN 1 ELSE 20 END AS n FROM v HAVING COUNT(*) > 0),
placed AS (
  SELECT CASE WHEN s.lo = s.hi THEN 0
              ELSE LEAST((CAST((v.value - s.lo) * 100 AS BIGINT) * 20) // CAST((s.hi - s.lo) * 100 AS BIGINT), 19) END AS bin
  FROM v, s
),
edges AS (
  SELECT CAST(b AS INTEGER) AS bin,
    CAST(s.lo + (s.hi - s.lo) * b / s.n AS DOUBLE) AS lower,
    CASE WHEN b = s.n - 1 THEN CAST(s.hi AS DOUBLE) ELSE CAST(s.lo + (s.hi - s.lo) * (b + 1) / s.n AS DOUBLE) END AS upper
  FROM s, range(0, s.n) AS r(b)
)
SELECT e.bin, e.lower, e.upper, COUNT(p.bin) AS count
FROM edges e LEFT JOIN placed p ON p.bin = e.bin
GROUP BY e.bin, e.lower, e.upper
) AS q
UNION ALL
SELECT 'topUserSpendingPerDayResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
spend AS (
  SELECT user_id, date, SUM(price) AS spending
  FROM log WHERE event_type = 'purchase'
  GROUP BY user_id, date
),
best AS (SELECT date, MAX(spending) AS top FROM spend GROUP BY date)
SELECT s.user_id, s.spending, s.date
FROM spend s JOIN best b ON s.date IS NOT DISTINCT FROM b.date
WHERE s.spending IS NOT DISTINCT FROM b.top
) AS q
UNION ALL
SELECT 'topUserSpendingPerMonthResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
spend AS (
  SELECT user_id, month, SUM(price) AS spending
  FROM log WHERE event_type = 'purchase'
  GROUP BY user_id, month
),
best AS (SELECT month, MAX(spending) AS top FROM spend GROUP BY month)
SELECT s.user_id, s.spending, s.month
FROM spend s JOIN best b ON s.month IS NOT DISTINCT FROM b.month
WHERE s.spending IS NOT DISTINCT FROM b.top
) AS q
UNION ALL
SELECT 'topUserSpendingResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
WITH log AS (
  SELECT
    event_time, event_type, product_id, category_id, category_code, brand,
    CAST(price AS DECIMAL(18, 2)) AS price, user_id, user_session,
    try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
    CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
    strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM shop_events
),
spend AS (
  SELECT user_id, SUM(price) AS spending
  FROM log WHERE event_type = 'purchase' GROUP BY user_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spending DESC NULLS LAST, user_id ASC NULLS LAST) AS INTEGER) AS position, user_id, spending
FROM spend
ORDER BY position
LIMIT 10
) AS q
UNION ALL
SELECT 'mostPopularProductIdByMonth' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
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
  SELECT purchase_count, product_id, CAST(RANK() OVER (PARTITION BY month ORDER BY purchase_count DESC) AS INTEGER) AS rank, month
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 50
) AS q
UNION ALL
SELECT 'mostPopularProductId' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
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
  SELECT product_id, COUNT(product_id) AS purchase_count
  FROM log WHERE event_type = 'purchase' AND product_id IS NOT NULL
  GROUP BY product_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY purchase_count DESC, product_id ASC NULLS LAST) AS INTEGER) AS position, product_id, purchase_count
FROM counts
ORDER BY position
LIMIT 50
) AS q
UNION ALL
SELECT 'mostPopularBrandByMonth' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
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
  SELECT brand, month, COUNT(product_id) AS purchase_count
  FROM log WHERE event_type = 'purchase' AND brand IS NOT NULL
  GROUP BY brand, month
),
ranked AS (
  SELECT purchase_count, brand, CAST(RANK() OVER (PARTITION BY month ORDER BY purchase_count DESC) AS INTEGER) AS rank, month
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
) AS q
UNION ALL
SELECT 'mostPopularBrand' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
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
  SELECT brand, COUNT(product_id) AS purchase_count
  FROM log WHERE event_type = 'purchase' AND brand IS NOT NULL
  GROUP BY brand
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY purchase_count DESC, brand ASC NULLS LAST) AS INTEGER) AS position, brand, purchase_count
FROM counts
ORDER BY position
LIMIT 20
) AS q
UNION ALL
SELECT 'mostPopularCategoryCodeByMonth' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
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
  SELECT category_code, month, COUNT(product_id) AS purchase_count
  FROM log WHERE event_type = 'purchase' AND category_code IS NOT NULL
  GROUP BY category_code, month
),
ranked AS (
  SELECT purchase_count, category_code, CAST(RANK() OVER (PARTITION BY month ORDER BY purchase_count DESC) AS INTEGER) AS rank, month
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
) AS q
UNION ALL
SELECT 'mostPopularCategoryCode' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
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
  SELECT category_code, COUNT(product_id) AS purchase_count
  FROM log WHERE event_type = 'purchase' AND category_code IS NOT NULL
  GROUP BY category_code
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY purchase_count DESC, category_code ASC NULLS LAST) AS INTEGER) AS position, category_code, purchase_count
FROM counts
ORDER BY position
LIMIT 10
) AS q
UNION ALL
SELECT 'nullCounts' AS report, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
SELECT 'product_id' AS dimension, COUNT(*) FILTER (WHERE product_id IS NULL) AS null_count FROM shop_events
UNION ALL
SELECT 'brand', COUNT(*) FILTER (WHERE brand IS NULL) FROM shop_events
UNION ALL
SELECT 'category_code', COUNT(*) FILTER (WHERE category_code IS NULL) FROM shop_events
) AS q
