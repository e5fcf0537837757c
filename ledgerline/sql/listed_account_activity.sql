-- Per distinct account-list entry: matching lines of current deliveries in
-- each feed and the span of their business dates.
WITH cur AS (
  SELECT delivery_id,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS d
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
keys AS (
  SELECT 'R' AS side, r.Account AS k, c.d FROM realized_rows r JOIN cur c ON r.delivery_id = c.delivery_id AND c.feed = 'RealizedPL' AND c.d IS NOT NULL
  UNION ALL
  SELECT 'D', r.AccountNumber, c.d FROM daily_rows r JOIN cur c ON r.delivery_id = c.delivery_id AND c.feed = 'DailyPL' AND c.d IS NOT NULL
),
e AS (SELECT DISTINCT list_name, account FROM account_list)
SELECT e.list_name, e.account,
       count(*) FILTER (WHERE k.side = 'R') AS realized_lines,
       count(*) FILTER (WHERE k.side = 'D') AS daily_lines,
       min(k.d) AS first_date, max(k.d) AS last_date
FROM e LEFT JOIN keys k ON k.k = e.account
GROUP BY e.list_name, e.account
