-- Outcome of every request: feed date, status, first failure reason
-- (missing_file, missing_measure, malformed_amount) and missing files.
WITH needs AS (
  SELECT r.run_id, r.report, r.list_name, r.requested_at, e.entity, f.feed,
         CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE) AS feed_date,
         f.measures
  FROM report_runs r
  CROSS JOIN LATERAL (SELECT DISTINCT unnest(r.entities) AS entity) e
  JOIN (VALUES ('realized', 'RealizedPL', ['TodayRealizedPL', 'TodayCouponInterest', 'TodayCouponPayment']),
               ('daily', 'DailyPL', ['TodayRealizedPL', 'TodayCouponInterest', 'TodayTotalPL']),
               ('daily_mtd', 'DailyPL', ['TodayUnrealizedPL', 'TodayRealizedPL', 'TodayCouponInterest', 'TodayTotalPL',
                                         'MTDUnrealizedPL', 'MTDRealizedPL', 'MTDCouponInterest', 'MTDTotalPL']),
               ('reconcile', 'RealizedPL', ['TodayRealizedPL', 'TodayCouponInterest', 'TodayCouponPayment']),
               ('reconcile', 'DailyPL', ['TodayRealizedPL', 'TodayCouponInterest', 'TodayTotalPL'])) f(report, feed, measures)
    ON f.report = r.report
  WHERE e.entity IS NOT NULL
),
named AS (
  SELECT *, entity || '_' || feed || '_' || strftime(feed_date, '%Y%m%d') || '.csv' AS file_name,
         'inbound/' || entity || '/' || strftime(feed_date, '%Y') || '/' || entity || '_' || feed || '_' || strftime(feed_date, '%Y%m%d') || '.csv' AS path
  FROM needs
),
res AS (
  SELECT n.run_id, n.report, n.list_name, n.feed, n.file_name, any_value(n.measures) AS measures,
         arg_max(f.delivery_id, (f.received_at, f.delivery_id)) AS delivery_id,
         arg_max(f.header, (f.received_at, f.delivery_id)) AS header
  FROM named n LEFT JOIN feed_files f ON f.path = n.path AND f.received_at <= n.requested_at
  GROUP BY n.run_id, n.report, n.list_name, n.feed, n.file_name
),
acc AS (SELECT DISTINCT list_name, account FROM account_list),
lines AS (
  SELECT res.run_id, res.measures, [r.TodayRealizedPL, r.TodayCouponInterest, r.TodayCouponPayment] AS vals,
         ['TodayRealizedPL', 'TodayCouponInterest', 'TodayCouponPayment'] AS names
  FROM res JOIN realized_rows r ON r.delivery_id = res.delivery_id AND res.feed = 'RealizedPL'
  JOIN acc ON acc.list_name = res.list_name AND acc.account = r.Account
  UNION ALL
  SELECT res.run_id, res.measures,
         [r.TodayUnrealizedPL, r.TodayRealizedPL, r.TodayCouponInterest, r.TodayTotalPL,
          r.MTDUnrealizedPL, r.MTDRealizedPL, r.MTDCouponInterest, r.MTDTotalPL],
         ['TodayUnrealizedPL', 'TodayRealizedPL', 'TodayCouponInterest', 'TodayTotalPL',
          'MTDUnrealizedPL', 'MTDRealizedPL', 'MTDCouponInterest', 'MTDTotalPL']
  FROM res JOIN daily_rows r ON r.delivery_id = res.delivery_id AND res.feed = 'DailyPL'
  JOIN acc ON acc.list_name = res.list_name AND acc.account = r.AccountNumber
),
bad AS (
  SELECT DISTINCT run_id FROM lines
  WHERE len(list_filter(list_zip(names, vals), lambda p: list_contains(measures, p[1]) AND p[2] IS NOT NULL
        AND p[2] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
        AND NOT regexp_full_match(p[2], '[+-]?[0-9]+([.][0-9]+)?'))) > 0
),
per_feed AS (
  SELECT run_id, feed,
         list_sort(list(file_name) FILTER (WHERE delivery_id IS NULL)) AS missing,
         len(list_filter(any_value(measures), lambda m: NOT list_contains(flatten(list(coalesce(header, []))), m))) > 0 AS no_measure
  FROM res GROUP BY run_id, feed
),
per_run AS (
  SELECT run_id, list_sort(flatten(list(missing))) AS missing_files, bool_or(no_measure) AS no_measure
  FROM per_feed GROUP BY run_id
),
j AS (
  SELECT r.run_id, r.report, CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE) AS feed_date,
         coalesce(p.missing_files, []) AS missing_files,
         CASE WHEN len(coalesce(p.missing_files, [])) > 0 THEN 'missing_file'
              WHEN coalesce(p.no_measure, false) THEN 'missing_measure'
              WHEN r.run_id IN (SELECT run_id FROM bad) THEN 'malformed_amount' END AS reason
  FROM report_runs r LEFT JOIN per_run p ON p.run_id = r.run_id
)
SELECT run_id, report, feed_date, CASE WHEN reason IS NULL THEN 'ok' ELSE 'failed' END AS status, reason, missing_files
FROM j
