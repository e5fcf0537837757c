-- Realized measures of the typed realized feed summed per business date,
-- entity and account (all accounts, no total).
WITH t AS (
  WITH cur AS (
    SELECT delivery_id,
           regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 1) AS entity,
           regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
           try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS business_date
    FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
  ),
  r AS (
    SELECT c.entity, c.business_date, x.*
    FROM realized_rows x JOIN cur c ON x.delivery_id = c.delivery_id
    WHERE c.feed = 'RealizedPL' AND c.business_date IS NOT NULL
  ),
  u AS (
    SELECT r.*, [TodayRealizedPL, TodayCouponInterest, TodayCouponPayment, Today_FundingInterest,
                 TodayPrincipalPaydown, MTDRealizedPL, MTDFundingInterest, MTDCouponInterest,
                 MTDCouponPayment, MTDPrincipalPaydown, YTDRealizedPL, YTDFundingInterest,
                 YTDCouponInterest, YTDCouponPayment, YTDPrincipalPaydown] AS amounts
    FROM r
  )
  SELECT delivery_id, entity, business_date,
         CASE WHEN Account IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Account END AS Account,
         CASE WHEN CUSIP IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CUSIP END AS CUSIP,
         CASE WHEN regexp_full_match(TodayRealizedPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayRealizedPL AS DECIMAL(24,6)) END AS TodayRealizedPL,
         CASE WHEN regexp_full_match(TodayCouponInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayCouponInterest AS DECIMAL(24,6)) END AS TodayCouponInterest,
         CASE WHEN regexp_full_match(TodayCouponPayment, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayCouponPayment AS DECIMAL(24,6)) END AS TodayCouponPayment,
         CASE WHEN regexp_full_match(Today_FundingInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(Today_FundingInterest AS DECIMAL(24,6)) END AS Today_FundingInterest,
         CASE WHEN regexp_full_match(TodayPrincipalPaydown, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(TodayPrincipalPaydown AS DECIMAL(24,6)) END AS TodayPrincipalPaydown,
         CASE WHEN regexp_full_match(MTDRealizedPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(MTDRealizedPL AS DECIMAL(24,6)) END AS MTDRealizedPL,
         CASE WHEN regexp_full_match(MTDFundingInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(MTDFundingInterest AS DECIMAL(24,6)) END AS MTDFundingInterest,
         CASE WHEN regexp_full_match(MTDCouponInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(MTDCouponInterest AS DECIMAL(24,6)) END AS MTDCouponInterest,
         CASE WHEN regexp_full_match(MTDCouponPayment, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(MTDCouponPayment AS DECIMAL(24,6)) END AS MTDCouponPayment,
         CASE WHEN regexp_full_match(MTDPrincipalPaydown, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(MTDPrincipalPaydown AS DECIMAL(24,6)) END AS MTDPrincipalPaydown,
         CASE WHEN regexp_full_match(YTDRealizedPL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(YTDRealizedPL AS DECIMAL(24,6)) END AS YTDRealizedPL,
         CASE WHEN regexp_full_match(YTDFundingInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(YTDFundingInterest AS DECIMAL(24,6)) END AS YTDFundingInterest,
         CASE WHEN regexp_full_match(YTDCouponInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(YTDCouponInterest AS DECIMAL(24,6)) END AS YTDCouponInterest,
         CASE WHEN regexp_full_match(YTDCouponPayment, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(YTDCouponPayment AS DECIMAL(24,6)) END AS YTDCouponPayment,
         CASE WHEN regexp_full_match(YTDPrincipalPaydown, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(YTDPrincipalPaydown AS DECIMAL(24,6)) END AS YTDPrincipalPaydown
  FROM u
  WHERE len(list_filter(amounts, lambda a: a IS NOT NULL
          AND a NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
          AND NOT regexp_full_match(a, '[+-]?[0-9]+([.][0-9]+)?'))) = 0
)
SELECT business_date, entity, Account,
       CAST(coalesce(sum(TodayRealizedPL), 0) AS DECIMAL(38,6)) AS TodayRealizedPL,
       CAST(coalesce(sum(TodayCouponInterest), 0) AS DECIMAL(38,6)) AS TodayCouponInterest,
       CAST(coalesce(sum(TodayCouponPayment), 0) AS DECIMAL(38,6)) AS TodayCouponPayment
FROM t WHERE Account IS NOT NULL
GROUP BY business_date, entity, Account
