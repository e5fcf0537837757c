-- Daily P&L per 'core_pl' account and business date in US dollars, at the
-- latest rate up to that date, with a total per date; dates are left out as
-- in the daily history.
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
         r.Currency,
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
rates AS (
  SELECT rate_date, currency, CAST(usd_rate AS DECIMAL(15,8)) AS rate FROM fx_rates
  WHERE regexp_full_match(usd_rate, '[+-]?[0-9]+([.][0-9]+)?') AND CAST(usd_rate AS DOUBLE) > 0
),
needed AS (SELECT DISTINCT business_date, Currency FROM kept),
dated AS (
  SELECT n.business_date, n.Currency,
         CASE WHEN n.Currency = 'USD' THEN CAST(1 AS DECIMAL(15,8)) ELSE arg_max(r.rate, r.rate_date) END AS rate
  FROM needed n LEFT JOIN rates r ON r.currency = n.Currency AND r.rate_date <= n.business_date
  GROUP BY n.business_date, n.Currency
),
acct AS (
  SELECT k.business_date, k.AccountNumber,
         CAST(round(coalesce(sum(CAST(v[1] AS DECIMAL(22,6)) * rate), 0), 6) AS DECIMAL(38,6)) AS TodayRealizedPL,
         CAST(round(coalesce(sum(CAST(v[2] AS DECIMAL(22,6)) * rate), 0), 6) AS DECIMAL(38,6)) AS TodayCouponInterest,
         CAST(round(coalesce(sum(CAST(v[3] AS DECIMAL(22,6)) * rate), 0), 6) AS DECIMAL(38,6)) AS TodayTotalPL,
         count(*) FILTER (rate IS NULL) AS unconverted_lines
  FROM kept k LEFT JOIN dated d ON d.business_date = k.business_date AND d.Currency = k.Currency
  WHERE k.business_date NOT IN (SELECT business_date FROM bad_dates)
  GROUP BY k.business_date, k.AccountNumber
),
dollars AS (
  SELECT business_date, AccountNumber, false AS is_total, TodayRealizedPL, TodayCouponInterest, TodayTotalPL, unconverted_lines FROM acct
  UNION ALL
  SELECT d.business_date, 'Total', true, CAST(coalesce(sum(TodayRealizedPL), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(TodayCouponInterest), 0) AS DECIMAL(38,6)),
         CAST(coalesce(sum(TodayTotalPL), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(unconverted_lines), 0) AS BIGINT)
  FROM (SELECT DISTINCT business_date FROM dc) d LEFT JOIN acct a ON a.business_date = d.business_date
  WHERE d.business_date NOT IN (SELECT business_date FROM bad_dates)
  GROUP BY d.business_date
)
SELECT * FROM dollars
