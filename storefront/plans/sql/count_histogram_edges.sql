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
SELECT metric, bin, lower, upper FROM edges
