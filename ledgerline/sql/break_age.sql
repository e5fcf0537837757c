-- For every break, how many consecutive reconciled dates (ending on its
-- date) the same account has been breaking, and the first of them.
WITH h AS (
  WITH cur AS (
    SELECT delivery_id, header,
           regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
           try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS business_date
    FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
  ),
  c AS (SELECT * FROM cur WHERE business_date IS NOT NULL AND feed IN ('RealizedPL', 'DailyPL')),
  lines AS (
    SELECT 'R' AS side, c.business_date, r.Account AS acct,
           [r.TodayRealizedPL, r.TodayCouponInterest, r.TodayCouponPayment] AS t
    FROM realized_rows r JOIN c ON r.delivery_id = c.delivery_id AND c.feed = 'RealizedPL'
    WHERE r.Account IN (SELECT account FROM account_list WHERE list_name = 'core_pl')
    UNION ALL
    SELECT 'D', c.business_date, r.AccountNumber,
           [r.TodayRealizedPL, r.TodayCouponInterest, r.TodayTotalPL]
    FROM daily_rows r JOIN c ON r.delivery_id = c.delivery_id AND c.feed = 'DailyPL'
    WHERE r.AccountNumber IN (SELECT account FROM account_list WHERE list_name = 'core_pl')
  ),
  typed AS (
    SELECT side, business_date, acct,
           list_transform(t, lambda a: CASE WHEN regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a AS DECIMAL(24,6)) END) AS v,
           len(list_filter(t, lambda a: a IS NOT NULL
               AND a NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
               AND NOT regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?'))) > 0 AS bad
    FROM lines
  ),
  bad_dates AS (
    SELECT business_date FROM c WHERE feed = 'RealizedPL' GROUP BY business_date
    HAVING NOT (bool_or(list_contains(header, 'TodayRealizedPL')) AND bool_or(list_contains(header, 'TodayCouponInterest'))
                AND bool_or(list_contains(header, 'TodayCouponPayment')))
    UNION
    SELECT business_date FROM c WHERE feed = 'DailyPL' GROUP BY business_date
    HAVING NOT (bool_or(list_contains(header, 'TodayRealizedPL')) AND bool_or(list_contains(header, 'TodayCouponInterest'))
                AND bool_or(list_contains(header, 'TodayTotalPL')))
    UNION
    SELECT business_date FROM typed WHERE bad
  ),
  dates AS (
    SELECT business_date FROM c WHERE feed = 'RealizedPL'
    INTERSECT
    SELECT business_date FROM c WHERE feed = 'DailyPL'
    EXCEPT
    SELECT business_date FROM bad_dates
  ),
  acct AS (
    SELECT side, business_date, acct,
           CAST(coalesce(sum(v[1]), 0) AS DECIMAL(38,6)) AS s1,
           CAST(coalesce(sum(v[2]), 0) AS DECIMAL(38,6)) AS s2
    FROM typed WHERE business_date IN (SELECT business_date FROM dates)
    GROUP BY side, business_date, acct
  ),
  summ AS (
    SELECT side, business_date, acct, false AS is_total, s1, s2 FROM acct
    UNION ALL
    SELECT s.side, d.business_date, 'Total', true,
           CAST(coalesce(sum(a.s1), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.s2), 0) AS DECIMAL(38,6))
    FROM dates d CROSS JOIN (VALUES ('R'), ('D')) s(side)
    LEFT JOIN acct a ON a.business_date = d.business_date AND a.side = s.side
    GROUP BY s.side, d.business_date
  ),
  r AS (SELECT * FROM summ WHERE side = 'R'),
  dd AS (SELECT * FROM summ WHERE side = 'D')
  SELECT coalesce(r.business_date, dd.business_date) AS business_date,
         coalesce(r.acct, dd.acct) AS Account,
         coalesce(r.is_total, dd.is_total) AS is_total,
         r.s1 AS RealizedPL_TodayRealizedPL, dd.s1 AS DailyPL_TodayRealizedPL,
         CAST(r.s1 - dd.s1 AS DECIMAL(38,6)) AS Difference_TodayRealizedPL,
         r.s2 AS RealizedPL_TodayCouponInterest, dd.s2 AS DailyPL_TodayCouponInterest,
         CAST(r.s2 - dd.s2 AS DECIMAL(38,6)) AS Difference_TodayCouponInterest
  FROM r FULL JOIN dd
    ON r.business_date = dd.business_date AND r.acct = dd.acct AND r.is_total = dd.is_total
),
b AS (
  SELECT business_date, Account,
         CASE WHEN RealizedPL_TodayRealizedPL IS NULL THEN 'daily_only'
              WHEN DailyPL_TodayRealizedPL IS NULL THEN 'realized_only' ELSE 'amount' END AS break_kind,
         Difference_TodayRealizedPL, Difference_TodayCouponInterest
  FROM h
  WHERE NOT is_total
    AND (Difference_TodayRealizedPL IS NULL OR Difference_TodayRealizedPL <> 0
         OR Difference_TodayCouponInterest IS NULL OR Difference_TodayCouponInterest <> 0)
),
dates AS (SELECT business_date, dense_rank() OVER (ORDER BY business_date) AS rk FROM (SELECT DISTINCT business_date FROM h)),
r AS (
  SELECT b.business_date, b.Account, d.rk,
         d.rk - row_number() OVER (PARTITION BY b.Account ORDER BY d.rk) AS island
  FROM b JOIN dates d ON d.business_date = b.business_date
)
SELECT business_date, Account,
       CAST(row_number() OVER (PARTITION BY Account, island ORDER BY rk) AS INTEGER) AS age,
       min(business_date) OVER (PARTITION BY Account, island) AS first_break_date
FROM r
