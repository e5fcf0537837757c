-- Feed keys of current deliveries that match no listed account exactly but
-- match one once surrounding white space is removed and case ignored.
WITH cur AS (
  SELECT delivery_id,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS d
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
keys AS (
  SELECT 'RealizedPL' AS feed, r.Account AS k FROM realized_rows r JOIN cur c ON r.delivery_id = c.delivery_id AND c.feed = 'RealizedPL' AND c.d IS NOT NULL
  UNION ALL
  SELECT 'DailyPL', r.AccountNumber FROM daily_rows r JOIN cur c ON r.delivery_id = c.delivery_id AND c.feed = 'DailyPL' AND c.d IS NOT NULL
),
counted AS (SELECT feed, k, count(*) AS lines FROM keys WHERE k IS NOT NULL GROUP BY feed, k),
listed AS (SELECT DISTINCT account FROM account_list)
SELECT c.feed, c.k AS raw_key, min(l.account) AS account, any_value(c.lines) AS lines
FROM counted c JOIN listed l
  ON lower(regexp_replace(c.k, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) = lower(l.account)
WHERE c.k NOT IN (SELECT account FROM listed)
GROUP BY c.feed, c.k
