-- Files each request needs (distinct entity x needed feed, previous
-- business day) and the delivery available when it was requested.
WITH needs AS (
  SELECT r.run_id, r.requested_at, e.entity, f.feed,
         CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE) AS feed_date
  FROM report_runs r
  CROSS JOIN LATERAL (SELECT DISTINCT unnest(r.entities) AS entity) e
  JOIN (VALUES ('realized', 'RealizedPL'), ('daily', 'DailyPL'), ('daily_mtd', 'DailyPL'),
               ('reconcile', 'RealizedPL'), ('reconcile', 'DailyPL')) f(report, feed) ON f.report = r.report
  WHERE e.entity IS NOT NULL
),
named AS (
  SELECT *, entity || '_' || feed || '_' || strftime(feed_date, '%Y%m%d') || '.csv' AS file_name FROM needs
)
SELECT n.run_id, n.entity, n.feed, n.feed_date, n.file_name,
       arg_max(f.delivery_id, (f.received_at, f.delivery_id)) AS delivery_id
FROM named n
LEFT JOIN feed_files f
  ON f.path = 'inbound/' || n.entity || '/' || strftime(n.feed_date, '%Y') || '/' || n.file_name
 AND f.received_at <= n.requested_at
GROUP BY n.run_id, n.entity, n.feed, n.feed_date, n.file_name
