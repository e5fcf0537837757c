-- Realized P&L history account rows rolled up to calendar months, with a
-- total per month.
WITH h AS (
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
  )
  SELECT business_date, Account, false AS is_total, TodayRealizedPL, TodayCouponInterest, TodayCouponPayment FROM acct
  UNION ALL
  SELECT d.business_date, 'Total', true,
         CAST(coalesce(sum(a.TodayRealizedPL), 0) AS DECIMAL(38,6)),
         CAST(coalesce(sum(a.TodayCouponInterest), 0) AS DECIMAL(38,6)),
         CAST(coalesce(sum(a.TodayCouponPayment), 0) AS DECIMAL(38,6))
  FROM dates d LEFT JOIN acct a ON a.business_date = d.business_date
  GROUP BY d.business_date
),
m AS (
  SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, Account,
         CAST(sum(TodayRealizedPL) AS DECIMAL(38,6)) AS TodayRealizedPL,
         CAST(sum(TodayCouponInterest) AS DECIMAL(38,6)) AS TodayCouponInterest,
         CAST(sum(TodayCouponPayment) AS DECIMAL(38,6)) AS TodayCouponPayment
  FROM h WHERE NOT is_total GROUP BY 1, 2
)
SELECT month, Account, false AS is_total, TodayRealizedPL, TodayCouponInterest, TodayCouponPayment FROM m
UNION ALL
SELECT month, 'Total', true, CAST(sum(TodayRealizedPL) AS DECIMAL(38,6)), CAST(sum(TodayCouponInterest) AS DECIMAL(38,6)),
       CAST(sum(TodayCouponPayment) AS DECIMAL(38,6))
FROM m GROUP BY month
