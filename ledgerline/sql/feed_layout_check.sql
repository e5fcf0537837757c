-- Header of each current feed delivery (file name of the feed form) against
-- the feed's known columns.
WITH cur AS (
  SELECT delivery_id, path, header,
         regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 2) AS feed,
         try_strptime(regexp_extract(path, '^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$', 3), '%Y%m%d')::DATE AS d
  FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
k AS (
  SELECT *,
    CASE WHEN feed = 'RealizedPL' THEN
      ['Account', 'CUSIP', 'TodayRealizedPL', 'TodayCouponInterest', 'TodayCouponPayment', 'Today_FundingInterest',
       'TodayPrincipalPaydown', 'MTDRealizedPL', 'MTDFundingInterest', 'MTDCouponInterest', 'MTDCouponPayment',
       'MTDPrincipalPaydown', 'YTDRealizedPL', 'YTDFundingInterest', 'YTDCouponInterest', 'YTDCouponPayment',
       'YTDPrincipalPaydown']
    ELSE
      ['AccountNumber', 'OfficeRR', 'Currency', 'CUSIP', 'Sedol', 'Symbol', 'SecurityType', 'SecurityDescription',
       'ClosingPrice', 'factor', 'Rate', 'TradeQuantity', 'TradeMarketValue', 'SettleQuantity', 'SettleMarketValue',
       'TodayUnrealizedPL', 'TodayRealizedPL', 'TodayCouponInterest', 'TodayFundingInterest', 'TodayTotalPL',
       'MTDUnrealizedPL', 'MTDRealizedPL', 'MTDCouponInterest', 'MTDFundingInterest', 'MTDTotalPL',
       'YTDUnrealizedPL', 'YTDRealizedPL', 'YTDCouponInterest', 'YTDFundingInterest', 'YTDTotalPL']
    END AS known,
    CASE WHEN feed = 'RealizedPL' THEN ['TodayRealizedPL', 'TodayCouponInterest', 'TodayCouponPayment']
    ELSE ['TodayUnrealizedPL', 'TodayRealizedPL', 'TodayCouponInterest', 'TodayTotalPL',
          'MTDUnrealizedPL', 'MTDRealizedPL', 'MTDCouponInterest', 'MTDTotalPL'] END AS summed
  FROM cur WHERE feed IN ('RealizedPL', 'DailyPL')
)
SELECT delivery_id, path, feed,
       list_sort(list_filter(known, lambda c: NOT list_contains(header, c))) AS missing_columns,
       list_sort(list_distinct(list_filter(header, lambda c: c IS NOT NULL AND NOT list_contains(known, c)))) AS extra_columns,
       len(list_filter(summed, lambda c: NOT list_contains(header, c))) > 0 AS missing_summed
FROM k
