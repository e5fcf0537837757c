-- Expected files (every entity x feed x business date seen in any
-- well-formed path) with no delivery at all.
WITH d AS (
  SELECT regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 1) AS entity,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS business_date
  FROM feed_files
),
ok AS (SELECT * FROM d WHERE business_date IS NOT NULL),
grid AS (
  SELECT e.entity, f.feed, b.business_date
  FROM (SELECT DISTINCT entity FROM ok) e
  CROSS JOIN (VALUES ('RealizedPL'), ('DailyPL')) f(feed)
  CROSS JOIN (SELECT DISTINCT business_date FROM ok) b
)
SELECT entity, feed, business_date,
       entity || '_' || feed || '_' || strftime(business_date, '%Y%m%d') || '.csv' AS file_name
FROM grid
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.entity = grid.entity AND ok.feed = grid.feed AND ok.business_date = grid.business_date)
