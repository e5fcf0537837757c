-- Malformed amount cells of current deliveries, per delivery, column and
-- exact text, with the number of lines holding it.
WITH cur AS (
  SELECT delivery_id FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, delivery_id DESC) = 1
),
cells AS (
  SELECT delivery_id, 'RealizedPL' AS feed, unnest(map_entries(MAP {
    'TodayRealizedPL': TodayRealizedPL, 'TodayCouponInterest': TodayCouponInterest, 'TodayCouponPayment': TodayCouponPayment,
    'Today_FundingInterest': Today_FundingInterest, 'TodayPrincipalPaydown': TodayPrincipalPaydown, 'MTDRealizedPL': MTDRealizedPL,
    'MTDFundingInterest': MTDFundingInterest, 'MTDCouponInterest': MTDCouponInterest, 'MTDCouponPayment': MTDCouponPayment,
    'MTDPrincipalPaydown': MTDPrincipalPaydown, 'YTDRealizedPL': YTDRealizedPL, 'YTDFundingInterest': YTDFundingInterest,
    'YTDCouponInterest': YTDCouponInterest, 'YTDCouponPayment': YTDCouponPayment, 'YTDPrincipalPaydown': YTDPrincipalPaydown})) AS e
  FROM realized_rows WHERE delivery_id IN (SELECT delivery_id FROM cur)
  UNION ALL
  SELECT delivery_id, 'DailyPL', unnest(map_entries(MAP {
    'TodayUnrealizedPL': TodayUnrealizedPL, 'TodayRealizedPL': TodayRealizedPL, 'TodayCouponInterest': TodayCouponInterest,
    'TodayFundingInterest': TodayFundingInterest, 'TodayTotalPL': TodayTotalPL, 'MTDUnrealizedPL': MTDUnrealizedPL,
    'MTDRealizedPL': MTDRealizedPL, 'MTDCouponInterest': MTDCouponInterest, 'MTDFundingInterest': MTDFundingInterest,
    'MTDTotalPL': MTDTotalPL, 'YTDUnrealizedPL': YTDUnrealizedPL, 'YTDRealizedPL': YTDRealizedPL,
    'YTDCouponInterest': YTDCouponInterest, 'YTDFundingInterest': YTDFundingInterest, 'YTDTotalPL': YTDTotalPL}))
  FROM daily_rows WHERE delivery_id IN (SELECT delivery_id FROM cur)
)
SELECT delivery_id, feed, e.key AS column_name, e.value AS raw_value, count(*) AS lines
FROM cells
WHERE e.value IS NOT NULL
  AND e.value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  AND NOT regexp_full_match(e.value, '[+-]?[0-9]+([.][0-9]+)?')
GROUP BY ALL
