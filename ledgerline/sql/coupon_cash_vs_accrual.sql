-- Coupon interest accrued and coupons paid per 'core_pl' account and month, and
-- the securities whose accrual no payment follows in that month or later.
WITH cur AS (
  SELECT delivery_id, header,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS business_date
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
rc AS (SELECT * FROM cur WHERE feed = 'RealizedPL' AND business_date IS NOT NULL),
kept AS (
  SELECT c.business_date, r.Account, r.CUSIP,
         CASE WHEN regexp_full_match(r.TodayRealizedPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(r.TodayRealizedPL AS DECIMAL(24,6)) END AS m1,
         CASE WHEN regexp_full_match(r.TodayCouponInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(r.TodayCouponInterest AS DECIMAL(24,6)) END AS m2,
         CASE WHEN regexp_full_match(r.TodayCouponPayment, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(r.TodayCouponPayment AS DECIMAL(24,6)) END AS m3,
         len(list_filter([r.TodayRealizedPL, r.TodayCouponInterest, r.TodayCouponPayment], lambda a: a IS NOT NULL
             AND a NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
             AND NOT regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?'))) > 0 AS bad
  FROM realized_rows r JOIN rc c ON r.delivery_id = c.delivery_id
  WHERE r.Account IN (SELECT account FROM account_list WHERE list_name = 'core_pl')
),
bad_dates AS (
  SELECT business_date FROM rc GROUP BY business_date
  HAVING NOT (bool_or(list_contains(header, 'TodayRealizedPL')) AND bool_or(list_contains(header, 'TodayCouponInterest'))
              AND bool_or(list_contains(header, 'TodayCouponPayment')))
  UNION
  SELECT business_date FROM kept WHERE bad
),
dates AS (SELECT DISTINCT business_date FROM rc WHERE business_date NOT IN (SELECT business_date FROM bad_dates)),
used AS (SELECT date_trunc('month', business_date)::DATE AS month, * FROM kept WHERE business_date IN (SELECT business_date FROM dates)),
coupon AS (SELECT month, Account, CUSIP, sum(m2) AS accrued FROM used
           WHERE CUSIP NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY month, Account, CUSIP HAVING sum(m2) > 0),
unpaid AS (SELECT month, Account, count(*) AS n, sum(accrued) AS accrued FROM coupon c
           WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.Account = c.Account AND u.CUSIP = c.CUSIP AND u.month >= c.month AND u.m3 <> 0)
           GROUP BY month, Account),
total AS (SELECT month, Account, coalesce(sum(m2), 0) AS accrued, coalesce(sum(m3), 0) AS paid FROM used GROUP BY month, Account)
SELECT t.month, t.Account, CAST(t.accrued AS DECIMAL(38,6)) AS accrued, CAST(t.paid AS DECIMAL(38,6)) AS paid,
       CAST(t.accrued - t.paid AS DECIMAL(38,6)) AS difference,
       coalesce(u.n, 0) AS unpaid_coupons, CAST(coalesce(u.accrued, 0) AS DECIMAL(38,6)) AS unpaid_accrued
FROM total t LEFT JOIN unpaid u ON u.month = t.month AND u.Account = t.Account
