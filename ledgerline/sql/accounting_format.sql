-- The realized P&L report with amounts as accounting display text.
WITH r AS (
  WITH runs AS (SELECT * FROM report_runs WHERE report = 'realized'),
  s_named AS (
    SELECT r.run_id, r.requested_at, e.entity,
           e.entity || '_RealizedPL_' || strftime(CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE), '%Y%m%d') || '.csv' AS file_name,
           'inbound/' || e.entity || '/' || strftime(CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE), '%Y') || '/'
             || e.entity || '_RealizedPL_' || strftime(CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE), '%Y%m%d') || '.csv' AS path
    FROM runs r CROSS JOIN LATERAL (SELECT DISTINCT unnest(r.entities) AS entity) e
    WHERE e.entity IS NOT NULL
  ),
  s_res AS (
    SELECT n.run_id, arg_max(f.delivery_id, (f.received_at, f.delivery_id)) AS delivery_id,
           arg_max(f.header, (f.received_at, f.delivery_id)) AS header
    FROM s_named n LEFT JOIN feed_files f ON f.path = n.path AND f.received_at <= n.requested_at
    GROUP BY n.run_id, n.file_name
  ),
  s_kept AS (
    SELECT res.run_id, r.Account AS k,
           list_transform([r.TodayRealizedPL, r.TodayCouponInterest, r.TodayCouponPayment], lambda a: CASE WHEN regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a AS DECIMAL(24,6)) END) AS v,
           len(list_filter([r.TodayRealizedPL, r.TodayCouponInterest, r.TodayCouponPayment], lambda a: a IS NOT NULL AND a NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
               AND NOT regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?'))) > 0 AS bad
    FROM s_res res JOIN realized_rows r ON r.delivery_id = res.delivery_id
    JOIN runs ON runs.run_id = res.run_id
    JOIN (SELECT DISTINCT list_name, account FROM account_list) acc ON acc.list_name = runs.list_name AND acc.account = r.Account
  ),
  s_fail AS (
    SELECT run_id FROM s_res GROUP BY run_id
    HAVING bool_or(delivery_id IS NULL)
        OR len(list_filter(['TodayRealizedPL', 'TodayCouponInterest', 'TodayCouponPayment'], lambda m: NOT list_contains(flatten(list(coalesce(header, []))), m))) > 0
    UNION
    SELECT run_id FROM s_kept WHERE bad
  ),
  ok AS (SELECT run_id FROM runs WHERE run_id NOT IN (SELECT run_id FROM s_fail)),
  s_acct AS (
    SELECT run_id, k, CAST(coalesce(sum(v[1]), 0) AS DECIMAL(38,6)) AS TodayRealizedPL,
           CAST(coalesce(sum(v[2]), 0) AS DECIMAL(38,6)) AS TodayCouponInterest,
           CAST(coalesce(sum(v[3]), 0) AS DECIMAL(38,6)) AS TodayCouponPayment
    FROM s_kept WHERE run_id IN (SELECT run_id FROM ok)
    GROUP BY run_id, k
  ),
  s_summary AS (
    SELECT run_id, k, false AS is_total, TodayRealizedPL, TodayCouponInterest, TodayCouponPayment FROM s_acct
    UNION ALL
    SELECT ok.run_id, 'Total', true, CAST(coalesce(sum(a.TodayRealizedPL), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.TodayCouponInterest), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.TodayCouponPayment), 0) AS DECIMAL(38,6))
    FROM ok LEFT JOIN s_acct a ON a.run_id = ok.run_id
    GROUP BY ok.run_id
  )
  SELECT run_id, k AS Account, is_total, TodayRealizedPL, TodayCouponInterest, TodayCouponPayment FROM s_summary
)
SELECT run_id, Account, is_total,
       CASE WHEN TodayRealizedPL IS NULL THEN NULL
            WHEN TodayRealizedPL < 0 THEN '(' || format('{:,.2f}', round(abs(TodayRealizedPL), 2)) || ')'
            ELSE format('{:,.2f}', round(abs(TodayRealizedPL), 2)) END AS TodayRealizedPL,
       CASE WHEN TodayCouponInterest IS NULL THEN NULL
            WHEN TodayCouponInterest < 0 THEN '(' || format('{:,.2f}', round(abs(TodayCouponInterest), 2)) || ')'
            ELSE format('{:,.2f}', round(abs(TodayCouponInterest), 2)) END AS TodayCouponInterest,
       CASE WHEN TodayCouponPayment IS NULL THEN NULL
            WHEN TodayCouponPayment < 0 THEN '(' || format('{:,.2f}', round(abs(TodayCouponPayment), 2)) || ')'
            ELSE format('{:,.2f}', round(abs(TodayCouponPayment), 2)) END AS TodayCouponPayment
FROM r
