-- Securities on which the realized and daily books of a date and entity differ,
-- for 'core_pl' accounts, where both feeds have whole headers and plain amounts.
WITH cur AS (
  SELECT delivery_id, header,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 1) AS entity,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS business_date
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
files AS (SELECT * FROM cur WHERE feed <> '' AND business_date IS NOT NULL),
lines AS (
  SELECT 'RealizedPL' AS feed, delivery_id, Account, CUSIP, TodayRealizedPL AS a, TodayCouponInterest AS b FROM realized_rows
  UNION ALL
  SELECT 'DailyPL', delivery_id, AccountNumber, CUSIP, TodayRealizedPL, TodayCouponInterest FROM daily_rows
),
kept AS (
  SELECT f.business_date, f.entity, l.feed, l.Account, CASE WHEN l.CUSIP NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN l.CUSIP END AS CUSIP,
         CASE WHEN regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a AS DECIMAL(24,6)) END AS a,
         CASE WHEN regexp_full_match(b, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(b AS DECIMAL(24,6)) END AS b,
         len(list_filter([a, b], lambda x: x IS NOT NULL AND x NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
             AND NOT regexp_full_match(x, '[+-]?[0-9]+([.][0-9]+)?'))) > 0 AS bad
  FROM lines l JOIN files f ON l.delivery_id = f.delivery_id AND l.feed = f.feed
  WHERE l.Account IN (SELECT account FROM account_list WHERE list_name = 'core_pl')
),
usable AS (
  SELECT business_date, entity FROM files GROUP BY business_date, entity
  HAVING count(DISTINCT feed) = 2
     AND bool_and(list_contains(header, CASE feed WHEN 'RealizedPL' THEN 'Account' ELSE 'AccountNumber' END) AND list_contains(header, 'CUSIP')
                  AND list_contains(header, 'TodayRealizedPL') AND list_contains(header, 'TodayCouponInterest'))
  EXCEPT
  SELECT business_date, entity FROM kept WHERE bad
),
books AS (
  SELECT business_date, entity, Account, CUSIP,
         coalesce(sum(a) FILTER (feed = 'RealizedPL'), 0) AS ra, coalesce(sum(a) FILTER (feed = 'DailyPL'), 0) AS da,
         coalesce(sum(b) FILTER (feed = 'RealizedPL'), 0) AS rb, coalesce(sum(b) FILTER (feed = 'DailyPL'), 0) AS db
  FROM kept JOIN usable USING (business_date, entity) GROUP BY ALL
)
SELECT business_date, entity, Account, CUSIP,
       CAST(ra AS DECIMAL(38,6)) AS RealizedPL_TodayRealizedPL, CAST(da AS DECIMAL(38,6)) AS DailyPL_TodayRealizedPL,
       CAST(ra - da AS DECIMAL(38,6)) AS Difference_TodayRealizedPL,
       CAST(rb AS DECIMAL(38,6)) AS RealizedPL_TodayCouponInterest, CAST(db AS DECIMAL(38,6)) AS DailyPL_TodayCouponInterest,
       CAST(rb - db AS DECIMAL(38,6)) AS Difference_TodayCouponInterest
FROM books WHERE ra <> da OR rb <> db
