-- Current deliveries with identical repeated lines (every column equal,
-- NULL matching NULL): distinct repeated contents and extra copies.
WITH cur AS (
  SELECT delivery_id,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS d
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
copies AS (
  SELECT 'RealizedPL' AS feed, delivery_id, count(*) AS n
  FROM realized_rows
  WHERE delivery_id IN (SELECT delivery_id FROM cur WHERE feed = 'RealizedPL' AND d IS NOT NULL)
  GROUP BY delivery_id, source_file, Account, CUSIP, TodayRealizedPL, TodayCouponInterest, TodayCouponPayment,
           Today_FundingInterest, TodayPrincipalPaydown, MTDRealizedPL, MTDFundingInterest, MTDCouponInterest,
           MTDCouponPayment, MTDPrincipalPaydown, YTDRealizedPL, YTDFundingInterest, YTDCouponInterest,
           YTDCouponPayment, YTDPrincipalPaydown
  UNION ALL
  SELECT 'DailyPL', delivery_id, count(*)
  FROM daily_rows
  WHERE delivery_id IN (SELECT delivery_id FROM cur WHERE feed = 'DailyPL' AND d IS NOT NULL)
  GROUP BY delivery_id, source_file, AccountNumber, OfficeRR, Currency, CUSIP, Sedol, Symbol, SecurityType,
           SecurityDescription, ClosingPrice, factor, Rate, TradeQuantity, TradeMarketValue, SettleQuantity,
           SettleMarketValue, TodayUnrealizedPL, TodayRealizedPL, TodayCouponInterest, TodayFundingInterest,
           TodayTotalPL, MTDUnrealizedPL, MTDRealizedPL, MTDCouponInterest, MTDFundingInterest, MTDTotalPL,
           YTDUnrealizedPL, YTDRealizedPL, YTDCouponInterest, YTDFundingInterest, YTDTotalPL
)
SELECT delivery_id, feed, count(*) AS repeated_contents, sum(n - 1) AS extra_lines
FROM copies WHERE n > 1
GROUP BY delivery_id, feed
