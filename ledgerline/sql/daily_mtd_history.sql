-- Today and month-to-date daily P&L (8 measures) per 'core_pl' account and
-- business date of the current DailyPL deliveries, with a total per date.
WITH cur AS (
  SELECT delivery_id, header,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS business_date
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
dc AS (SELECT * FROM cur WHERE feed = 'DailyPL' AND business_date IS NOT NULL),
kept AS (
  SELECT c.business_date, r.AccountNumber,
         [r.TodayUnrealizedPL, r.TodayRealizedPL, r.TodayCouponInterest, r.TodayTotalPL,
          r.MTDUnrealizedPL, r.MTDRealizedPL, r.MTDCouponInterest, r.MTDTotalPL] AS t
  FROM daily_rows r JOIN dc c ON r.delivery_id = c.delivery_id
  WHERE r.AccountNumber IN (SELECT account FROM account_list WHERE list_name = 'core_pl')
),
typed AS (
  SELECT business_date, AccountNumber,
         list_transform(t, lambda a: CASE WHEN regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a AS DECIMAL(24,6)) END) AS v,
         len(list_filter(t, lambda a: a IS NOT NULL
             AND a NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
             AND NOT regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?'))) > 0 AS bad
  FROM kept
),
bad_dates AS (
  SELECT business_date FROM dc GROUP BY business_date
  HAVING NOT (bool_or(list_contains(header, 'TodayUnrealizedPL')) AND bool_or(list_contains(header, 'TodayRealizedPL'))
              AND bool_or(list_contains(header, 'TodayCouponInterest')) AND bool_or(list_contains(header, 'TodayTotalPL'))
              AND bool_or(list_contains(header, 'MTDUnrealizedPL')) AND bool_or(list_contains(header, 'MTDRealizedPL'))
              AND bool_or(list_contains(header, 'MTDCouponInterest')) AND bool_or(list_contains(header, 'MTDTotalPL')))
  UNION
  SELECT business_date FROM typed WHERE bad
),
dates AS (SELECT DISTINCT business_date FROM dc WHERE business_date NOT IN (SELECT business_date FROM bad_dates)),
acct AS (
  SELECT business_date, AccountNumber,
         CAST(coalesce(sum(v[1]), 0) AS DECIMAL(38,6)) AS TodayUnrealizedPL,
         CAST(coalesce(sum(v[2]), 0) AS DECIMAL(38,6)) AS TodayRealizedPL,
         CAST(coalesce(sum(v[3]), 0) AS DECIMAL(38,6)) AS TodayCouponInterest,
         CAST(coalesce(sum(v[4]), 0) AS DECIMAL(38,6)) AS TodayTotalPL,
         CAST(coalesce(sum(v[5]), 0) AS DECIMAL(38,6)) AS MTDUnrealizedPL,
         CAST(coalesce(sum(v[6]), 0) AS DECIMAL(38,6)) AS MTDRealizedPL,
         CAST(coalesce(sum(v[7]), 0) AS DECIMAL(38,6)) AS MTDCouponInterest,
         CAST(coalesce(sum(v[8]), 0) AS DECIMAL(38,6)) AS MTDTotalPL
  FROM typed WHERE business_date IN (SELECT business_date FROM dates)
  GROUP BY business_date, AccountNumber
)
SELECT business_date, AccountNumber, false AS is_total,
       TodayUnrealizedPL, TodayRealizedPL, TodayCouponInterest, TodayTotalPL,
       MTDUnrealizedPL, MTDRealizedPL, MTDCouponInterest, MTDTotalPL
FROM acct
UNION ALL
SELECT d.business_date, 'Total', true,
       CAST(coalesce(sum(a.TodayUnrealizedPL), 0) AS DECIMAL(38,6)),
       CAST(coalesce(sum(a.TodayRealizedPL), 0) AS DECIMAL(38,6)),
       CAST(coalesce(sum(a.TodayCouponInterest), 0) AS DECIMAL(38,6)),
       CAST(coalesce(sum(a.TodayTotalPL), 0) AS DECIMAL(38,6)),
       CAST(coalesce(sum(a.MTDUnrealizedPL), 0) AS DECIMAL(38,6)),
       CAST(coalesce(sum(a.MTDRealizedPL), 0) AS DECIMAL(38,6)),
       CAST(coalesce(sum(a.MTDCouponInterest), 0) AS DECIMAL(38,6)),
       CAST(coalesce(sum(a.MTDTotalPL), 0) AS DECIMAL(38,6))
FROM dates d LEFT JOIN acct a ON a.business_date = d.business_date
GROUP BY d.business_date
