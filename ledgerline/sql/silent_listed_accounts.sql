-- Per feed and business date of its current deliveries, the list entries
-- whose account has no line that day.
WITH cur AS (
  SELECT delivery_id,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS d
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
c AS (SELECT * FROM cur WHERE d IS NOT NULL AND feed IN ('RealizedPL', 'DailyPL')),
present AS (
  SELECT DISTINCT 'RealizedPL' AS feed, c.d, r.Account AS k FROM realized_rows r JOIN c ON r.delivery_id = c.delivery_id AND c.feed = 'RealizedPL'
  UNION
  SELECT DISTINCT 'DailyPL', c.d, r.AccountNumber FROM daily_rows r JOIN c ON r.delivery_id = c.delivery_id AND c.feed = 'DailyPL'
),
e AS (SELECT DISTINCT list_name, account FROM account_list)
SELECT fd.feed, fd.d AS business_date, e.list_name, e.account
FROM (SELECT DISTINCT feed, d FROM c) fd CROSS JOIN e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.feed = fd.feed AND p.d = fd.d AND p.k = e.account)
