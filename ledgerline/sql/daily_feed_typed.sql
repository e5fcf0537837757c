-- Typed rows of the current DailyPL deliveries; rows with malformed text in
-- any of the 15 P&L amount columns are left out.
WITH cur AS (
  SELECT delivery_id,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 1) AS entity,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS business_date
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
u AS (
  SELECT c.entity, c.business_date, x.*,
         [TodayUnrealizedPL, TodayRealizedPL, TodayCouponInterest, TodayFundingInterest, TodayTotalPL,
          MTDUnrealizedPL, MTDRealizedPL, MTDCouponInterest, MTDFundingInterest, MTDTotalPL,
          YTDUnrealizedPL, YTDRealizedPL, YTDCouponInterest, YTDFundingInterest, YTDTotalPL] AS amounts
  FROM daily_rows x JOIN cur c ON x.delivery_id = c.delivery_id
  WHERE c.feed = 'DailyPL' AND c.business_date IS NOT NULL
)
SELECT delivery_id, entity, business_date,
       CASE WHEN AccountNumber IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE AccountNumber END AS AccountNumber,
       CASE WHEN Currency IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Currency END AS Currency,
       CASE WHEN CUSIP IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CUSIP END AS CUSIP,
       CASE WHEN regexp_full_match(TodayUnrealizedPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayUnrealizedPL AS DECIMAL(24,6)) END AS TodayUnrealizedPL,
       CASE WHEN regexp_full_match(TodayRealizedPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayRealizedPL AS DECIMAL(24,6)) END AS TodayRealizedPL,
       CASE WHEN regexp_full_match(TodayCouponInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayCouponInterest AS DECIMAL(24,6)) END AS TodayCouponInterest,
       CASE WHEN regexp_full_match(TodayFundingInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayFundingInterest AS DECIMAL(24,6)) END AS TodayFundingInterest,
       CASE WHEN regexp_full_match(TodayTotalPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayTotalPL AS DECIMAL(24,6)) END AS TodayTotalPL,
       CASE WHEN regexp_full_match(MTDUnrealizedPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(MTDUnrealizedPL AS DECIMAL(24,6)) END AS MTDUnrealizedPL,
       CASE WHEN regexp_full_match(MTDRealizedPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(MTDRealizedPL AS DECIMAL(24,6)) END AS MTDRealizedPL,
       CASE WHEN regexp_full_match(MTDCouponInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(MTDCouponInterest AS DECIMAL(24,6)) END AS MTDCouponInterest,
       CASE WHEN regexp_full_match(MTDFundingInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(MTDFundingInterest AS DECIMAL(24,6)) END AS MTDFundingInterest,
       CASE WHEN regexp_full_match(MTDTotalPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(MTDTotalPL AS DECIMAL(24,6)) END AS MTDTotalPL,
       CASE WHEN regexp_full_match(YTDUnrealizedPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(YTDUnrealizedPL AS DECIMAL(24,6)) END AS YTDUnrealizedPL,
       CASE WHEN regexp_full_match(YTDRealizedPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(YTDRealizedPL AS DECIMAL(24,6)) END AS YTDRealizedPL,
       CASE WHEN regexp_full_match(YTDCouponInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(YTDCouponInterest AS DECIMAL(24,6)) END AS YTDCouponInterest,
       CASE WHEN regexp_full_match(YTDFundingInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(YTDFundingInterest AS DECIMAL(24,6)) END AS YTDFundingInterest,
       CASE WHEN regexp_full_match(YTDTotalPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(YTDTotalPL AS DECIMAL(24,6)) END AS YTDTotalPL
FROM u
WHERE len(list_filter(amounts, lambda a: a IS NOT NULL
        AND a NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
        AND NOT regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?'))) = 0
