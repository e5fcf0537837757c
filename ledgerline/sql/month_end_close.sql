-- Realized P&L per 'core_pl' account and month as known at the start of the 6th
-- of the next month, and what changed since the previous close for earlier months.
WITH files AS (
  SELECT delivery_id, path, received_at,
         date_trunc('month', try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d'))::DATE AS own
  FROM feed_files WHERE regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) = 'RealizedPL'
),
months AS (
  SELECT unnest(generate_series(min(own), max(own), INTERVAL 1 MONTH))::DATE AS month FROM files
),
known AS (  -- the delivery of each path that each close knows
  SELECT m.month, f.own, arg_max(f.delivery_id, (f.received_at, f.delivery_id)) AS delivery_id
  FROM months m JOIN files f ON f.received_at < m.month + INTERVAL 1 MONTH + INTERVAL 5 DAY AND f.own <= m.month
  GROUP BY m.month, f.own, f.path
),
listed AS (SELECT DISTINCT account FROM account_list WHERE list_name = 'core_pl'),
lines AS (
  SELECT delivery_id, Account, coalesce(CASE WHEN regexp_full_match(TodayRealizedPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayRealizedPL AS DECIMAL(24,6)) END, 0) AS m0, coalesce(CASE WHEN regexp_full_match(TodayCouponInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayCouponInterest AS DECIMAL(24,6)) END, 0) AS m1, coalesce(CASE WHEN regexp_full_match(TodayCouponPayment, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayCouponPayment AS DECIMAL(24,6)) END, 0) AS m2
  FROM realized_rows WHERE Account IN (SELECT account FROM listed)
),
state AS (  -- per close: the month itself, and all earlier ones
  SELECT k.month, l.Account, k.own = k.month AS is_own, sum(l.m0) AS m0, sum(l.m1) AS m1, sum(l.m2) AS m2
  FROM known k JOIN lines l ON l.delivery_id = k.delivery_id GROUP BY ALL
),
rows_ AS (
  SELECT m.month, a.account AS Account, 
         coalesce((SELECT sum(m0) FROM state s WHERE s.month = m.month AND s.Account = a.account AND is_own), 0) AS x0,
         coalesce((SELECT sum(m0) FROM state s WHERE s.month = m.month AND s.Account = a.account AND NOT is_own), 0)
         - coalesce((SELECT sum(m0) FROM state s WHERE s.month = m.month - INTERVAL 1 MONTH AND s.Account = a.account), 0) AS y0, 
         coalesce((SELECT sum(m1) FROM state s WHERE s.month = m.month AND s.Account = a.account AND is_own), 0) AS x1,
         coalesce((SELECT sum(m1) FROM state s WHERE s.month = m.month AND s.Account = a.account AND NOT is_own), 0)
         - coalesce((SELECT sum(m1) FROM state s WHERE s.month = m.month - INTERVAL 1 MONTH AND s.Account = a.account), 0) AS y1, 
         coalesce((SELECT sum(m2) FROM state s WHERE s.month = m.month AND s.Account = a.account AND is_own), 0) AS x2,
         coalesce((SELECT sum(m2) FROM state s WHERE s.month = m.month AND s.Account = a.account AND NOT is_own), 0)
         - coalesce((SELECT sum(m2) FROM state s WHERE s.month = m.month - INTERVAL 1 MONTH AND s.Account = a.account), 0) AS y2
  FROM months m CROSS JOIN listed a
)
SELECT month, Account, false AS is_total, CAST(x0 AS DECIMAL(38,6)) AS TodayRealizedPL, CAST(y0 AS DECIMAL(38,6)) AS Adjustment_TodayRealizedPL, CAST(x1 AS DECIMAL(38,6)) AS TodayCouponInterest, CAST(y1 AS DECIMAL(38,6)) AS Adjustment_TodayCouponInterest, CAST(x2 AS DECIMAL(38,6)) AS TodayCouponPayment, CAST(y2 AS DECIMAL(38,6)) AS Adjustment_TodayCouponPayment
FROM rows_
UNION ALL
SELECT month, 'Total', true, CAST(sum(x0) AS DECIMAL(38,6)), CAST(sum(y0) AS DECIMAL(38,6)), CAST(sum(x1) AS DECIMAL(38,6)), CAST(sum(y1) AS DECIMAL(38,6)), CAST(sum(x2) AS DECIMAL(38,6)), CAST(sum(y2) AS DECIMAL(38,6))
FROM rows_ GROUP BY month
