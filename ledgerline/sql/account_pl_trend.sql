-- Realized P&L per 'core_pl' account and business date with sums over the last
-- 5 and 20 business dates (of all current RealizedPL files) and the day's rank.
WITH cur AS (
  SELECT delivery_id, header,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS business_date
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
rc AS (SELECT * FROM cur WHERE feed = 'RealizedPL' AND business_date IS NOT NULL),
kept AS (
  SELECT c.business_date, r.Account,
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
acct AS (
  SELECT business_date, Account,
         CAST(coalesce(sum(m1), 0) AS DECIMAL(38,6)) AS TodayRealizedPL,
         CAST(coalesce(sum(m2), 0) AS DECIMAL(38,6)) AS TodayCouponInterest,
         CAST(coalesce(sum(m3), 0) AS DECIMAL(38,6)) AS TodayCouponPayment
  FROM kept WHERE business_date IN (SELECT business_date FROM dates)
  GROUP BY business_date, Account
),
days AS (SELECT business_date, row_number() OVER (ORDER BY business_date) AS n FROM (SELECT DISTINCT business_date FROM rc)),
a AS (SELECT n, acct.* FROM acct JOIN days USING (business_date)),
held AS (SELECT n FROM days WHERE business_date IN (SELECT business_date FROM dates))
SELECT a.business_date, a.Account, a.TodayRealizedPL,
       CAST((SELECT sum(b.TodayRealizedPL) FROM a b WHERE b.Account = a.Account AND b.n BETWEEN a.n - 4 AND a.n) AS DECIMAL(38,6)) AS sum_5,
       CAST((SELECT sum(b.TodayRealizedPL) FROM a b WHERE b.Account = a.Account AND b.n BETWEEN a.n - 19 AND a.n) AS DECIMAL(38,6)) AS sum_20,
       CAST((SELECT count(*) FROM held h WHERE h.n BETWEEN a.n - 4 AND a.n) AS INT) AS dates_5,
       CAST((SELECT count(*) FROM held h WHERE h.n BETWEEN a.n - 19 AND a.n) AS INT) AS dates_20,
       CAST(1 + (SELECT count(*) FROM a b WHERE b.n = a.n AND b.TodayRealizedPL > a.TodayRealizedPL) AS INT) AS day_rank
FROM a
