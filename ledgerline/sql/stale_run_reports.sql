-- Requests whose needed files have a current delivery other than the one
-- they used (including files that had not arrived yet).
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
  SELECT *, entity || '_' || feed || '_' || strftime(feed_date, '%Y%m%d') || '.csv' AS file_name,
         'inbound/' || entity || '/' || strftime(feed_date, '%Y') || '/' || entity || '_' || feed || '_' || strftime(feed_date, '%Y%m%d') || '.csv' AS path
  FROM needs
),
used AS (
  SELECT n.run_id, n.path, n.file_name, arg_max(f.delivery_id, (f.received_at, f.delivery_id)) AS used_id
  FROM named n LEFT JOIN feed_files f ON f.path = n.path AND f.received_at <= n.requested_at
  GROUP BY n.run_id, n.path, n.file_name
),
cur AS (
  SELECT path, arg_max(delivery_id, (received_at, delivery_id)) AS cur_id FROM feed_files GROUP BY path
),
changed AS (
  SELECT u.run_id, list_sort(list_distinct(list(u.file_name) FILTER (WHERE c.cur_id IS NOT NULL AND (u.used_id IS NULL OR u.used_id <> c.cur_id)))) AS files
  FROM used u LEFT JOIN cur c ON c.path = u.path
  GROUP BY u.run_id
)
SELECT r.run_id, len(coalesce(ch.files, [])) > 0 AS stale, coalesce(ch.files, []) AS changed_files
FROM report_runs r LEFT JOIN changed ch ON ch.run_id = r.run_id
