-- Realized P&L per 'core_pl' account, business date and entity, with a
-- total per date and entity; dates are left out as in the realized history.
WITH cur AS (
  SELECT delivery_id, header,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 1) AS entity,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS business_date
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
rc AS (SELECT * FROM cur WHERE feed = 'RealizedPL' AND business_date IS NOT NULL),
kept AS (
  SELECT c.business_date, c.entity, r.Account,
         list_transform([r.TodayRealizedPL, r.TodayCouponInterest, r.TodayCouponPayment], lambda a: CASE WHEN regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a AS DECIMAL(24,6)) END) AS v,
         len(list_filter([r.TodayRealizedPL, r.TodayCouponInterest, r.TodayCouponPayment], lambda a: a IS NOT NULL AND a NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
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
groups AS (SELECT DISTINCT business_date, entity FROM rc WHERE business_date NOT IN (SELECT business_date FROM bad_dates)),
acct AS (
  SELECT business_date, entity, Account,
         CAST(coalesce(sum(v[1]), 0) AS DECIMAL(38,6)) AS TodayRealizedPL,
         CAST(coalesce(sum(v[2]), 0) AS DECIMAL(38,6)) AS TodayCouponInterest,
         CAST(coalesce(sum(v[3]), 0) AS DECIMAL(38,6)) AS TodayCouponPayment
  FROM kept WHERE business_date NOT IN (SELECT business_date FROM bad_dates)
  GROUP BY business_date, entity, Account
)
SELECT business_date, entity, Account, false AS is_total, TodayRealizedPL, TodayCouponInterest, TodayCouponPayment FROM acct
UNION ALL
SELECT g.business_date, g.entity, 'Total', true,
       CAST(coalesce(sum(a.TodayRealizedPL), 0) AS DECIMAL(38,6)),
       CAST(coalesce(sum(a.TodayCouponInterest), 0) AS DECIMAL(38,6)),
       CAST(coalesce(sum(a.TodayCouponPayment), 0) AS DECIMAL(38,6))
FROM groups g LEFT JOIN acct a ON a.business_date = g.business_date AND a.entity = g.entity
GROUP BY g.business_date, g.entity
