-- Rows of every report: the row count of the query it stores.
SELECT 'eventsAggByDay' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
SELECT
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events,
  date
FROM log
GROUP BY date
) AS q
UNION ALL
SELECT 'eventsAggByMonth' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
SELECT
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events,
  month
FROM log
GROUP BY month
) AS q
UNION ALL
SELECT 'eventsAgg' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
SELECT
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
FROM log
) AS q
UNION ALL
SELECT 'totalViewsHist' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
daily AS (
  SELECT date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log GROUP BY date
),
vals AS (
  UNPIVOT daily ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
bounds AS (
  SELECT metric, top, GREATEST(top // 20, 1) AS width, (top + GREATEST(top // 20, 1) - 1) // GREATEST(top // 20, 1) AS bins
  FROM (SELECT metric, GREATEST(MAX(value), 1) AS top FROM vals GROUP BY metric)
),
edges AS (
  SELECT metric, CAST(b AS INTEGER) AS bin, b * width AS lower,
    CASE WHEN b = bins - 1 THEN top ELSE (b + 1) * width END AS upper
  FROM bounds, range(0, bins) AS r(b)
),
hist AS (
  SELECT e.metric, e.bin, e.lower, e.upper, COUNT(v.value) AS count
  FROM edges e
  LEFT JOIN (SELECT vals.metric, vals.value, LEAST(vals.value // bounds.width, bounds.bins - 1) AS bin
             FROM vals JOIN bounds USING (metric)) v
    ON v.metric = e.metric AND v.bin = e.bin
  GROUP BY e.metric, e.bin, e.lower, e.upper
)
SELECT metric, bin, lower, upper, count FROM hist
) AS q WHERE metric = 'num_views'
UNION ALL
SELECT 'totalCartsHist' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
daily AS (
  SELECT date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log GROUP BY date
),
vals AS (
  UNPIVOT daily ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
bounds AS (
  SELECT metric, top, GREATEST(top // 20, 1) AS width, (top + GREATEST(top // 20, 1) - 1) // GREATEST(top // 20, 1) AS bins
  FROM (SELECT metric, GREATEST(MAX(value), 1) AS top FROM vals GROUP BY metric)
),
edges AS (
  SELECT metric, CAST(b AS INTEGER) AS bin, b * width AS lower,
    CASE WHEN b = bins - 1 THEN top ELSE (b + 1) * width END AS upper
  FROM bounds, range(0, bins) AS r(b)
),
hist AS (
  SELECT e.metric, e.bin, e.lower, e.upper, COUNT(v.value) AS count
  FROM edges e
  LEFT JOIN (SELECT vals.metric, vals.value, LEAST(vals.value // bounds.width, bounds.bins - 1) AS bin
             FROM vals JOIN bounds USING (metric)) v
    ON v.metric = e.metric AND v.bin = e.bin
  GROUP BY e.metric, e.bin, e.lower, e.upper
)
SELECT metric, bin, lower, upper, count FROM hist
) AS q WHERE metric = 'num_carts'
UNION ALL
SELECT 'totalRemoveFromCartsHist' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
daily AS (
  SELECT date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log GROUP BY date
),
vals AS (
  UNPIVOT daily ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
bounds AS (
  SELECT metric, top, GREATEST(top // 20, 1) AS width, (top + GREATEST(top // 20, 1) - 1) // GREATEST(top // 20, 1) AS bins
  FROM (SELECT metric, GREATEST(MAX(value), 1) AS top FROM vals GROUP BY metric)
),
edges AS (
  SELECT metric, CAST(b AS INTEGER) AS bin, b * width AS lower,
    CASE WHEN b = bins - 1 THEN top ELSE (b + 1) * width END AS upper
  FROM bounds, range(0, bins) AS r(b)
),
hist AS (
  SELECT e.metric, e.bin, e.lower, e.upper, COUNT(v.value) AS count
  FROM edges e
  LEFT JOIN (SELECT vals.metric, vals.value, LEAST(vals.value // bounds.width, bounds.bins - 1) AS bin
             FROM vals JOIN bounds USING (metric)) v
    ON v.metric = e.metric AND v.bin = e.bin
  GROUP BY e.metric, e.bin, e.lower, e.upper
)
SELECT metric, bin, lower, upper, count FROM hist
) AS q WHERE metric = 'num_remove_from_carts'
UNION ALL
SELECT 'totalPurchasesHist' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
daily AS (
  SELECT date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log GROUP BY date
),
vals AS (
  UNPIVOT daily ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
bounds AS (
  SELECT metric, top, GREATEST(top // 20, 1) AS width, (top + GREATEST(top // 20, 1) - 1) // GREATEST(top // 20, 1) AS bins
  FROM (SELECT metric, GREATEST(MAX(value), 1) AS top FROM vals GROUP BY metric)
),
edges AS (
  SELECT metric, CAST(b AS INTEGER) AS bin, b * width AS lower,
    CASE WHEN b = bins - 1 THEN top ELSE (b + 1) * width END AS upper
  FROM bounds, range(0, bins) AS r(b)
),
hist AS (
  SELECT e.metric, e.bin, e.lower, e.upper, COUNT(v.value) AS count
  FROM edges e
  LEFT JOIN (SELECT vals.metric, vals.value, LEAST(vals.value // bounds.width, bounds.bins - 1) AS bin
             FROM vals JOIN bounds USING (metric)) v
    ON v.metric = e.metric AND v.bin = e.bin
  GROUP BY e.metric, e.bin, e.lower, e.upper
)
SELECT metric, bin, lower, upper, count FROM hist
) AS q WHERE metric = 'num_purchases'
UNION ALL
SELECT 'totalEventsHist' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
daily AS (
  SELECT date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log GROUP BY date
),
vals AS (
  UNPIVOT daily ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
bounds AS (
  SELECT metric, top, GREATEST(top // 20, 1) AS width, (top + GREATEST(top // 20, 1) - 1) // GREATEST(top // 20, 1) AS bins
  FROM (SELECT metric, GREATEST(MAX(value), 1) AS top FROM vals GROUP BY metric)
),
edges AS (
  SELECT metric, CAST(b AS INTEGER) AS bin, b * width AS lower,
    CASE WHEN b = bins - 1 THEN top ELSE (b + 1) * width END AS upper
  FROM bounds, range(0, bins) AS r(b)
),
hist AS (
  SELECT e.metric, e.bin, e.lower, e.upper, COUNT(v.value) AS count
  FROM edges e
  LEFT JOIN (SELECT vals.metric, vals.value, LEAST(vals.value // bounds.width, bounds.bins - 1) AS bin
             FROM vals JOIN bounds USING (metric)) v
    ON v.metric = e.metric AND v.bin = e.bin
  GROUP BY e.metric, e.bin, e.lower, e.upper
)
SELECT metric, bin, lower, upper, count FROM hist
) AS q WHERE metric = 'num_events'
UNION ALL
SELECT 'topUserViewPerDayResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
rollup AS (
  SELECT user_id, date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log
  GROUP BY user_id, date
),
long AS (
  UNPIVOT rollup ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
best AS (SELECT metric, date, MAX(value) AS top FROM long GROUP BY metric, date)
SELECT l.metric, l.user_id, l.value, l.date
FROM long l JOIN best b ON l.metric = b.metric AND l.date IS NOT DISTINCT FROM b.date
WHERE l.value = b.top
) AS q WHERE metric = 'num_views'
UNION ALL
SELECT 'topUserCartPerDayResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
rollup AS (
  SELECT user_id, date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log
  GROUP BY user_id, date
),
long AS (
  UNPIVOT rollup ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
best AS (SELECT metric, date, MAX(value) AS top FROM long GROUP BY metric, date)
SELECT l.metric, l.user_id, l.value, l.date
FROM long l JOIN best b ON l.metric = b.metric AND l.date IS NOT DISTINCT FROM b.date
WHERE l.value = b.top
) AS q WHERE metric = 'num_carts'
UNION ALL
SELECT 'topUserRemoveFromCartPerDayResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
rollup AS (
  SELECT user_id, date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log
  GROUP BY user_id, date
),
long AS (
  UNPIVOT rollup ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
best AS (SELECT metric, date, MAX(value) AS top FROM long GROUP BY metric, date)
SELECT l.metric, l.user_id, l.value, l.date
FROM long l JOIN best b ON l.metric = b.metric AND l.date IS NOT DISTINCT FROM b.date
WHERE l.value = b.top
) AS q WHERE metric = 'num_remove_from_carts'
UNION ALL
SELECT 'topUserPurchasePerDayResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
rollup AS (
  SELECT user_id, date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log
  GROUP BY user_id, date
),
long AS (
  UNPIVOT rollup ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
best AS (SELECT metric, date, MAX(value) AS top FROM long GROUP BY metric, date)
SELECT l.metric, l.user_id, l.value, l.date
FROM long l JOIN best b ON l.metric = b.metric AND l.date IS NOT DISTINCT FROM b.date
WHERE l.value = b.top
) AS q WHERE metric = 'num_purchases'
UNION ALL
SELECT 'topUserEventPerDayResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
rollup AS (
  SELECT user_id, date,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log
  GROUP BY user_id, date
),
long AS (
  UNPIVOT rollup ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
best AS (SELECT metric, date, MAX(value) AS top FROM long GROUP BY metric, date)
SELECT l.metric, l.user_id, l.value, l.date
FROM long l JOIN best b ON l.metric = b.metric AND l.date IS NOT DISTINCT FROM b.date
WHERE l.value = b.top
) AS q WHERE metric = 'num_events'
UNION ALL
SELECT 'topUserViewPerMonthResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
rollup AS (
  SELECT user_id, month,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log
  GROUP BY user_id, month
),
long AS (
  UNPIVOT rollup ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
best AS (SELECT metric, month, MAX(value) AS top FROM long GROUP BY metric, month)
SELECT l.metric, l.user_id, l.value, l.month
FROM long l JOIN best b ON l.metric = b.metric AND l.month IS NOT DISTINCT FROM b.month
WHERE l.value = b.top
) AS q WHERE metric = 'num_views'
UNION ALL
SELECT 'topUserCartPerMonthResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
rollup AS (
  SELECT user_id, month,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log
  GROUP BY user_id, month
),
long AS (
  UNPIVOT rollup ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
best AS (SELECT metric, month, MAX(value) AS top FROM long GROUP BY metric, month)
SELECT l.metric, l.user_id, l.value, l.month
FROM long l JOIN best b ON l.metric = b.metric AND l.month IS NOT DISTINCT FROM b.month
WHERE l.value = b.top
) AS q WHERE metric = 'num_carts'
UNION ALL
SELECT 'topUserRemoveFromCartPerMonthResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
rollup AS (
  SELECT user_id, month,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log
  GROUP BY user_id, month
),
long AS (
  UNPIVOT rollup ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
best AS (SELECT metric, month, MAX(value) AS top FROM long GROUP BY metric, month)
SELECT l.metric, l.user_id, l.value, l.month
FROM long l JOIN best b ON l.metric = b.metric AND l.month IS NOT DISTINCT FROM b.month
WHERE l.value = b.top
) AS q WHERE metric = 'num_remove_from_carts'
UNION ALL
SELECT 'topUserPurchasePerMonthResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
rollup AS (
  SELECT user_id, month,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log
  GROUP BY user_id, month
),
long AS (
  UNPIVOT rollup ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
best AS (SELECT metric, month, MAX(value) AS top FROM long GROUP BY metric, month)
SELECT l.metric, l.user_id, l.value, l.month
FROM long l JOIN best b ON l.metric = b.metric AND l.month IS NOT DISTINCT FROM b.month
WHERE l.value = b.top
) AS q WHERE metric = 'num_purchases'
UNION ALL
SELECT 'topUserEventPerMonthResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
rollup AS (
  SELECT user_id, month,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log
  GROUP BY user_id, month
),
long AS (
  UNPIVOT rollup ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
best AS (SELECT metric, month, MAX(value) AS top FROM long GROUP BY metric, month)
SELECT l.metric, l.user_id, l.value, l.month
FROM long l JOIN best b ON l.metric = b.metric AND l.month IS NOT DISTINCT FROM b.month
WHERE l.value = b.top
) AS q WHERE metric = 'num_events'
UNION ALL
SELECT 'topUserViewResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
totals AS (
  SELECT user_id,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log GROUP BY user_id
),
long AS (
  UNPIVOT totals ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
numbered AS (
  SELECT metric, CAST(ROW_NUMBER() OVER (PARTITION BY metric ORDER BY value DESC, user_id ASC NULLS LAST) AS INTEGER) AS position, user_id, value
  FROM long
)
SELECT * FROM numbered WHERE position <= 10
) AS q WHERE metric = 'num_views'
UNION ALL
SELECT 'topUserCartResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
totals AS (
  SELECT user_id,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log GROUP BY user_id
),
long AS (
  UNPIVOT totals ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
numbered AS (
  SELECT metric, CAST(ROW_NUMBER() OVER (PARTITION BY metric ORDER BY value DESC, user_id ASC NULLS LAST) AS INTEGER) AS position, user_id, value
  FROM long
)
SELECT * FROM numbered WHERE position <= 10
) AS q WHERE metric = 'num_carts'
UNION ALL
SELECT 'topUserRemoveFromCartResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
totals AS (
  SELECT user_id,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log GROUP BY user_id
),
long AS (
  UNPIVOT totals ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
numbered AS (
  SELECT metric, CAST(ROW_NUMBER() OVER (PARTITION BY metric ORDER BY value DESC, user_id ASC NULLS LAST) AS INTEGER) AS position, user_id, value
  FROM long
)
SELECT * FROM numbered WHERE position <= 10
) AS q WHERE metric = 'num_remove_from_carts'
UNION ALL
SELECT 'topUserPurchaseResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
totals AS (
  SELECT user_id,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log GROUP BY user_id
),
long AS (
  UNPIVOT totals ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
numbered AS (
  SELECT metric, CAST(ROW_NUMBER() OVER (PARTITION BY metric ORDER BY value DESC, user_id ASC NULLS LAST) AS INTEGER) AS position, user_id, value
  FROM long
)
SELECT * FROM numbered WHERE position <= 10
) AS q WHERE metric = 'num_purchases'
UNION ALL
SELECT 'topUserEventResult' AS report, CAST(COUNT(*) AS BIGINT) AS rows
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
totals AS (
  SELECT user_id,
  COUNT(*) FILTER (WHERE event_type = 'view')             AS num_views,
  COUNT(*) FILTER (WHERE event_type = 'cart')             AS num_carts,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS num_remove_from_carts,
  COUNT(*) FILTER (WHERE event_type = 'purchase')         AS num_purchases,
  COUNT(event_type)                                       AS num_events
  FROM log GROUP BY user_id
),
long AS (
  UNPIVOT totals ON num_views, num_carts, num_remove_from_carts, num_purchases, num_events
  INTO NAME metric VALUE value
),
numbered AS (
  SELECT metric, CAST(ROW_NUMBER() OVER (PARTITION BY metric ORDER BY value DESC, user_id ASC NULLS LAST) AS INTEGER) AS position, user_id, value
  FROM long
)
SELECT * FROM numbered WHERE position <= 10
) AS q WHERE metric = 'num_events'
