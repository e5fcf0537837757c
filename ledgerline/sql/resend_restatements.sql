-- For paths delivered more than once: per key, realized P&L and coupon
-- interest of the first and the current delivery, where they differ.
WITH ranked AS (
  SELECT path,
         arg_min(delivery_id, (received_at, delivery_id)) AS first_id,
         arg_max(delivery_id, (received_at, delivery_id)) AS last_id,
         count(*) AS n
  FROM feed_files GROUP BY path
),
ids AS (
  SELECT first_id AS delivery_id, path, 'first' AS side FROM ranked WHERE n > 1
  UNION ALL
  SELECT last_id, path, 'current' FROM ranked WHERE n > 1
),
lines AS (
  SELECT 'RealizedPL' AS feed, i.path, i.side, r.Account AS k, r.TodayRealizedPL AS rp, r.TodayCouponInterest AS ci
  FROM realized_rows r JOIN ids i ON r.delivery_id = i.delivery_id
  UNION ALL
  SELECT 'DailyPL', i.path, i.side, r.AccountNumber, r.TodayRealizedPL, r.TodayCouponInterest
  FROM daily_rows r JOIN ids i ON r.delivery_id = i.delivery_id
),
sums AS (
  SELECT feed, path, side, k,
         CAST(coalesce(sum(CASE WHEN regexp_full_match(rp, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(rp AS DECIMAL(24,6)) END), 0) AS DECIMAL(38,6)) AS rp,
         CAST(coalesce(sum(CASE WHEN regexp_full_match(ci, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(ci AS DECIMAL(24,6)) END), 0) AS DECIMAL(38,6)) AS ci
  FROM lines
  WHERE k IS NOT NULL AND k NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  GROUP BY feed, path, side, k
),
f AS (SELECT * FROM sums WHERE side = 'first'),
c AS (SELECT * FROM sums WHERE side = 'current')
SELECT coalesce(f.path, c.path) AS path, coalesce(f.feed, c.feed) AS feed, coalesce(f.k, c.k) AS account,
       f.rp AS first_realized, c.rp AS current_realized, f.ci AS first_coupon, c.ci AS current_coupon
FROM f FULL JOIN c ON f.path = c.path AND f.k = c.k
WHERE f.k IS NULL OR c.k IS NULL OR f.rp <> c.rp OR f.ci <> c.ci
