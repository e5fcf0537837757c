-- Daily P&L per 'core_pl' account, business date and currency (never
-- converted), with a total per date and currency; dates are left out as in
-- the daily history, and lines without a currency are not summarised.
WITH cur AS (
  SELECT delivery_id, header,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 1) AS entity,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS business_date
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
dc AS (SELECT * FROM cur WHERE feed = 'DailyPL' AND business_date IS NOT NULL),
kept AS (
  SELECT c.business_date, r.AccountNumber,
         CASE WHEN r.Currency IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE r.Currency END AS Currency,
         list_transform([r.TodayRealizedPL, r.TodayCouponInterest, r.TodayTotalPL], lambda a: CASE WHEN regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a AS DECIMAL(24,6)) END) AS v,
         len(list_filter([r.TodayRealizedPL, r.TodayCouponInterest, r.TodayTotalPL], lambda a: a IS NOT NULL AND a NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
             AND NOT regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?'))) > 0 AS bad
  FROM daily_rows r JOIN dc c ON r.delivery_id = c.delivery_id
  WHERE r.AccountNumber IN (SELECT account FROM account_list WHERE list_name = 'core_pl')
),
bad_dates AS (
  SELECT business_date FROM dc GROUP BY business_date
  HAVING NOT (bool_or(list_contains(header, 'TodayRealizedPL')) AND bool_or(list_contains(header, 'TodayCouponInterest'))
              AND bool_or(list_contains(header, 'TodayTotalPL')))
  UNION
  SELECT business_date FROM kept WHERE bad
),
acct AS (
  SELECT business_date, Currency, AccountNumber,
         CAST(coalesce(sum(v[1]), 0) AS DECIMAL(38,6)) AS TodayRealizedPL,
         CAST(coalesce(sum(v[2]), 0) AS DECIMAL(38,6)) AS TodayCouponInterest,
         CAST(coalesce(sum(v[3]), 0) AS DECIMAL(38,6)) AS TodayTotalPL
  FROM kept WHERE Currency IS NOT NULL AND business_date NOT IN (SELECT business_date FROM bad_dates)
  GROUP BY business_date, Currency, AccountNumber
)
SELECT business_date, Currency, AccountNumber, false AS is_total, TodayRealizedPL, TodayCouponInterest, TodayTotalPL FROM acct
UNION ALL
SELECT business_date, Currency, 'Total', true,
       CAST(sum(TodayRealizedPL) AS DECIMAL(38,6)), CAST(sum(TodayCouponInterest) AS DECIMAL(38,6)), CAST(sum(TodayTotalPL) AS DECIMAL(38,6))
FROM acct GROUP BY business_date, Currency
