-- Realized-versus-daily comparison for every successful 'reconcile'
-- request: both books' sums per listed account and their differences.
WITH runs AS (SELECT * FROM report_runs WHERE report = 'reconcile'),
r_named AS (
  SELECT r.run_id, r.requested_at, e.entity,
         e.entity || '_RealizedPL_' || strftime(CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE), '%Y%m%d') || '.csv' AS file_name,
         'inbound/' || e.entity || '/' || strftime(CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE), '%Y') || '/'
           || e.entity || '_RealizedPL_' || strftime(CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE), '%Y%m%d') || '.csv' AS path
  FROM runs r CROSS JOIN LATERAL (SELECT DISTINCT unnest(r.entities) AS entity) e
  WHERE e.entity IS NOT NULL
),
r_res AS (
  SELECT n.run_id, arg_max(f.delivery_id, (f.received_at, f.delivery_id)) AS delivery_id,
         arg_max(f.header, (f.received_at, f.delivery_id)) AS header
  FROM r_named n LEFT JOIN feed_files f ON f.path = n.path AND f.received_at <= n.requested_at
  GROUP BY n.run_id, n.file_name
),
r_kept AS (
  SELECT res.run_id, r.Account AS k,
         list_transform([r.TodayRealizedPL, r.TodayCouponInterest, r.TodayCouponPayment], lambda a: CASE WHEN regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a AS DECIMAL(24,6)) END) AS v,
         len(list_filter([r.TodayRealizedPL, r.TodayCouponInterest, r.TodayCouponPayment], lambda a: a IS NOT NULL AND a NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
             AND NOT regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?'))) > 0 AS bad
  FROM r_res res JOIN realized_rows r ON r.delivery_id = res.delivery_id
  JOIN runs ON runs.run_id = res.run_id
  JOIN (SELECT DISTINCT list_name, account FROM account_list) acc ON acc.list_name = runs.list_name AND acc.account = r.Account
),
r_fail AS (
  SELECT run_id FROM r_res GROUP BY run_id
  HAVING bool_or(delivery_id IS NULL)
      OR len(list_filter(['TodayRealizedPL', 'TodayCouponInterest', 'TodayCouponPayment'], lambda m: NOT list_contains(flatten(list(coalesce(header, []))), m))) > 0
  UNION
  SELECT run_id FROM r_kept WHERE bad
),
d_named AS (
  SELECT r.run_id, r.requested_at, e.entity,
         e.entity || '_DailyPL_' || strftime(CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE), '%Y%m%d') || '.csv' AS file_name,
         'inbound/' || e.entity || '/' || strftime(CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE), '%Y') || '/'
           || e.entity || '_DailyPL_' || strftime(CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE), '%Y%m%d') || '.csv' AS path
  FROM runs r CROSS JOIN LATERAL (SELECT DISTINCT unnest(r.entities) AS entity) e
  WHERE e.entity IS NOT NULL
),
d_res AS (
  SELECT n.run_id, arg_max(f.delivery_id, (f.received_at, f.delivery_id)) AS delivery_id,
         arg_max(f.header, (f.received_at, f.delivery_id)) AS header
  FROM d_named n LEFT JOIN feed_files f ON f.path = n.path AND f.received_at <= n.requested_at
  GROUP BY n.run_id, n.file_name
),
d_kept AS (
  SELECT res.run_id, r.AccountNumber AS k,
         list_transform([r.TodayRealizedPL, r.TodayCouponInterest, r.TodayTotalPL], lambda a: CASE WHEN regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a AS DECIMAL(24,6)) END) AS v,
         len(list_filter([r.TodayRealizedPL, r.TodayCouponInterest, r.TodayTotalPL], lambda a: a IS NOT NULL AND a NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
             AND NOT regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?'))) > 0 AS bad
  FROM d_res res JOIN daily_rows r ON r.delivery_id = res.delivery_id
  JOIN runs ON runs.run_id = res.run_id
  JOIN (SELECT DISTINCT list_name, account FROM account_list) acc ON acc.list_name = runs.list_name AND acc.account = r.AccountNumber
),
d_fail AS (
  SELECT run_id FROM d_res GROUP BY run_id
  HAVING bool_or(delivery_id IS NULL)
      OR len(list_filter(['TodayRealizedPL', 'TodayCouponInterest', 'TodayTotalPL'], lambda m: NOT list_contains(flatten(list(coalesce(header, []))), m))) > 0
  UNION
  SELECT run_id FROM d_kept WHERE bad
),
ok AS (SELECT run_id FROM runs WHERE run_id NOT IN (SELECT run_id FROM r_fail UNION SELECT run_id FROM d_fail)),
r_acct AS (
  SELECT run_id, k, CAST(coalesce(sum(v[1]), 0) AS DECIMAL(38,6)) AS TodayRealizedPL,
         CAST(coalesce(sum(v[2]), 0) AS DECIMAL(38,6)) AS TodayCouponInterest,
         CAST(coalesce(sum(v[3]), 0) AS DECIMAL(38,6)) AS TodayCouponPayment
  FROM r_kept WHERE run_id IN (SELECT run_id FROM ok)
  GROUP BY run_id, k
),
r_summary AS (
  SELECT run_id, k, false AS is_total, TodayRealizedPL, TodayCouponInterest, TodayCouponPayment FROM r_acct
  UNION ALL
  SELECT ok.run_id, 'Total', true, CAST(coalesce(sum(a.TodayRealizedPL), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.TodayCouponInterest), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.TodayCouponPayment), 0) AS DECIMAL(38,6))
  FROM ok LEFT JOIN r_acct a ON a.run_id = ok.run_id
  GROUP BY ok.run_id
),
d_acct AS (
  SELECT run_id, k, CAST(coalesce(sum(v[1]), 0) AS DECIMAL(38,6)) AS TodayRealizedPL,
         CAST(coalesce(sum(v[2]), 0) AS DECIMAL(38,6)) AS TodayCouponInterest,
         CAST(coalesce(sum(v[3]), 0) AS DECIMAL(38,6)) AS TodayTotalPL
  FROM d_kept WHERE run_id IN (SELECT run_id FROM ok)
  GROUP BY run_id, k
),
d_summary AS (
  SELECT run_id, k, false AS is_total, TodayRealizedPL, TodayCouponInterest, TodayTotalPL FROM d_acct
  UNION ALL
  SELECT ok.run_id, 'Total', true, CAST(coalesce(sum(a.TodayRealizedPL), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.TodayCouponInterest), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.TodayTotalPL), 0) AS DECIMAL(38,6))
  FROM ok LEFT JOIN d_acct a ON a.run_id = ok.run_id
  GROUP BY ok.run_id
)
SELECT coalesce(r.run_id, d.run_id) AS run_id, coalesce(r.k, d.k) AS Account, coalesce(r.is_total, d.is_total) AS is_total,
       r.TodayRealizedPL AS RealizedPL_TodayRealizedPL, d.TodayRealizedPL AS DailyPL_TodayRealizedPL,
       CAST(r.TodayRealizedPL - d.TodayRealizedPL AS DECIMAL(38,6)) AS Difference_TodayRealizedPL,
       r.TodayCouponInterest AS RealizedPL_TodayCouponInterest, d.TodayCouponInterest AS DailyPL_TodayCouponInterest,
       CAST(r.TodayCouponInterest - d.TodayCouponInterest AS DECIMAL(38,6)) AS Difference_TodayCouponInterest
FROM r_summary r FULL JOIN d_summary d ON r.run_id = d.run_id AND r.k = d.k AND r.is_total = d.is_total
