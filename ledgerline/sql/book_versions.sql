-- Per feed path and account, each stretch of successive deliveries that hold
-- the account with the same two sums, and the time from its first delivery to
-- the first one after it.
WITH files AS (
  SELECT path, received_at, max(delivery_id) AS delivery_id, regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed
  FROM feed_files
  WHERE try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d') IS NOT NULL
  GROUP BY path, received_at
),
turns AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY received_at) AS turn,
         lead(received_at) OVER (PARTITION BY path ORDER BY received_at) AS next_at
  FROM files
),
lines AS (
  SELECT delivery_id, Account AS account, TodayRealizedPL AS rp, TodayCouponInterest AS ci FROM realized_rows
  UNION ALL
  SELECT delivery_id, AccountNumber, TodayRealizedPL, TodayCouponInterest FROM daily_rows
),
sums AS (
  SELECT delivery_id, account,
         CAST(coalesce(sum(CASE WHEN regexp_full_match(rp, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(rp AS DECIMAL(24,6)) END), 0) AS DECIMAL(38,6)) AS rp,
         CAST(coalesce(sum(CASE WHEN regexp_full_match(ci, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(ci AS DECIMAL(24,6)) END), 0) AS DECIMAL(38,6)) AS ci
  FROM lines
  WHERE account IS NOT NULL AND account NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  GROUP BY delivery_id, account
),
held AS (SELECT t.*, s.account, s.rp, s.ci FROM turns t JOIN sums s ON s.delivery_id = t.delivery_id)
SELECT h.path, h.feed, h.account, h.received_at AS valid_from,
       -- up to the first delivery that has no or another sum for the account
       (SELECT min(t.received_at) FROM turns t LEFT JOIN held o ON o.delivery_id = t.delivery_id AND o.account = h.account
        WHERE t.path = h.path AND t.turn > h.turn AND (o.rp IS NULL OR o.rp <> h.rp OR o.ci <> h.ci)) AS valid_to,
       h.rp AS TodayRealizedPL, h.ci AS TodayCouponInterest
FROM held h
LEFT JOIN held p ON p.path = h.path AND p.account = h.account AND p.turn = h.turn - 1
WHERE p.turn IS NULL OR p.rp <> h.rp OR p.ci <> h.ci
