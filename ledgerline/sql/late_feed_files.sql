-- Delivered files whose first delivery landed after a request that needed
-- them, with the earliest such request and the number of such requests.
WITH needs AS (
  SELECT r.run_id, r.requested_at, e.entity, f.feed,
         CAST(r.as_of - CASE WHEN isodow(r.as_of) = 1 THEN 3 ELSE 1 END AS DATE) AS feed_date
  FROM report_runs r
  CROSS JOIN LATERAL (SELECT DISTINCT unnest(r.entities) AS entity) e
  JOIN (VALUES ('realized', 'RealizedPL'), ('daily', 'DailyPL'), ('daily_mtd', 'DailyPL'),
               ('reconcile', 'RealizedPL'), ('reconcile', 'DailyPL')) f(report, feed) ON f.report = r.report
  WHERE e.entity IS NOT NULL
),
paths AS (
  SELECT run_id, requested_at,
         'inbound/' || entity || '/' || strftime(feed_date, '%Y') || '/' || entity || '_' || feed || '_' || strftime(feed_date, '%Y%m%d') || '.csv' AS path
  FROM needs
),
first AS (SELECT path, min(received_at) AS first_received_at FROM feed_files GROUP BY path)
SELECT p.path, f.first_received_at, min(p.requested_at) AS first_needed_at, count(*) AS runs_missed
FROM paths p JOIN first f ON f.path = p.path
WHERE p.requested_at < f.first_received_at
GROUP BY p.path, f.first_received_at
