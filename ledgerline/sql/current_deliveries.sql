-- Latest delivery per path, with entity, feed and business date parsed from
-- the path (all NULL when the file name or date is not well formed).
WITH parsed AS (
  SELECT f.*,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 1) AS e,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS fd,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS d
  FROM feed_files f
)
SELECT path,
       CASE WHEN d IS NOT NULL THEN e END AS entity,
       CASE WHEN d IS NOT NULL THEN fd END AS feed,
       d AS business_date,
       delivery_id,
       received_at,
       count(*) OVER (PARTITION BY path) AS deliveries
FROM parsed
QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
