-- First-sheet rows below the header of every workbook, with the 21 known
-- columns taken at their header position (text as stored).
WITH h AS (SELECT workbook, cells AS header FROM statement_cells WHERE sheet_no = 1 AND row_no = 4),
d AS (SELECT workbook, row_no, cells FROM statement_cells WHERE sheet_no = 1 AND row_no > 4)
SELECT d.workbook, d.row_no,
       CASE WHEN coalesce(list_position(h.header, 'Account'), 0) > 0 THEN d.cells[list_position(h.header, 'Account')] END AS Account,
       CASE WHEN coalesce(list_position(h.header, 'Cusip'), 0) > 0 THEN d.cells[list_position(h.header, 'Cusip')] END AS Cusip,
       CASE WHEN coalesce(list_position(h.header, 'Currency'), 0) > 0 THEN d.cells[list_position(h.header, 'Currency')] END AS Currency,
       CASE WHEN coalesce(list_position(h.header, 'Description'), 0) > 0 THEN d.cells[list_position(h.header, 'Description')] END AS Description,
       CASE WHEN coalesce(list_position(h.header, 'Coupon'), 0) > 0 THEN d.cells[list_position(h.header, 'Coupon')] END AS Coupon,
       CASE WHEN coalesce(list_position(h.header, 'Maturity Date'), 0) > 0 THEN d.cells[list_position(h.header, 'Maturity Date')] END AS MaturityDate,
       CASE WHEN coalesce(list_position(h.header, 'Open Position'), 0) > 0 THEN d.cells[list_position(h.header, 'Open Position')] END AS OpenPosition,
       CASE WHEN coalesce(list_position(h.header, 'Open Avg Price'), 0) > 0 THEN d.cells[list_position(h.header, 'Open Avg Price')] END AS OpenAvgPrice,
       CASE WHEN coalesce(list_position(h.header, 'Open Position Interest Per Unit'), 0) > 0 THEN d.cells[list_position(h.header, 'Open Position Interest Per Unit')] END AS OpenPositionInterestPerUnit,
       CASE WHEN coalesce(list_position(h.header, 'Close Position'), 0) > 0 THEN d.cells[list_position(h.header, 'Close Position')] END AS ClosePosition,
       CASE WHEN coalesce(list_position(h.header, 'Close Avg Price'), 0) > 0 THEN d.cells[list_position(h.header, 'Close Avg Price')] END AS CloseAvgPrice,
       CASE WHEN coalesce(list_position(h.header, 'Close Position Interest Per Unit'), 0) > 0 THEN d.cells[list_position(h.header, 'Close Position Interest Per Unit')] END AS ClosePositionInterestPerUnit,
       CASE WHEN coalesce(list_position(h.header, 'Market Price'), 0) > 0 THEN d.cells[list_position(h.header, 'Market Price')] END AS MarketPrice,
       CASE WHEN coalesce(list_position(h.header, 'Pool Factor'), 0) > 0 THEN d.cells[list_position(h.header, 'Pool Factor')] END AS PoolFactor,
       CASE WHEN coalesce(list_position(h.header, 'No Of Tickets'), 0) > 0 THEN d.cells[list_position(h.header, 'No Of Tickets')] END AS NoOfTickets,
       CASE WHEN coalesce(list_position(h.header, 'PnL'), 0) > 0 THEN d.cells[list_position(h.header, 'PnL')] END AS PnL,
       CASE WHEN coalesce(list_position(h.header, 'Bond Interest'), 0) > 0 THEN d.cells[list_position(h.header, 'Bond Interest')] END AS BondInterest,
       CASE WHEN coalesce(list_position(h.header, 'Principle Pay Down'), 0) > 0 THEN d.cells[list_position(h.header, 'Principle Pay Down')] END AS PrinciplePayDown,
       CASE WHEN coalesce(list_position(h.header, 'Premium'), 0) > 0 THEN d.cells[list_position(h.header, 'Premium')] END AS Premium,
       CASE WHEN coalesce(list_position(h.header, 'Bond Coupon'), 0) > 0 THEN d.cells[list_position(h.header, 'Bond Coupon')] END AS BondCoupon,
       CASE WHEN coalesce(list_position(h.header, 'UnRealized PnL'), 0) > 0 THEN d.cells[list_position(h.header, 'UnRealized PnL')] END AS UnRealizedPnL
FROM d LEFT JOIN h ON h.workbook = d.workbook
