-- Header (first sheet, row 4) of every workbook against the 21 known columns.
WITH books AS (SELECT DISTINCT workbook FROM statement_cells),
h AS (SELECT workbook, cells AS header FROM statement_cells WHERE sheet_no = 1 AND row_no = 4),
j AS (
  SELECT b.workbook,
         list_sort(list_filter(['Account', 'Cusip', 'Currency', 'Description', 'Coupon', 'Maturity Date', 'Open Position', 'Open Avg Price', 'Open Position Interest Per Unit', 'Close Position', 'Close Avg Price', 'Close Position Interest Per Unit', 'Market Price', 'Pool Factor', 'No Of Tickets', 'PnL', 'Bond Interest', 'Principle Pay Down', 'Premium', 'Bond Coupon', 'UnRealized PnL'], lambda c: NOT list_contains(coalesce(h.header, []), c))) AS missing_columns,
         list_sort(list_distinct(list_filter(coalesce(h.header, []), lambda c: c IS NOT NULL AND NOT list_contains(['Account', 'Cusip', 'Currency', 'Description', 'Coupon', 'Maturity Date', 'Open Position', 'Open Avg Price', 'Open Position Interest Per Unit', 'Close Position', 'Close Avg Price', 'Close Position Interest Per Unit', 'Market Price', 'Pool Factor', 'No Of Tickets', 'PnL', 'Bond Interest', 'Principle Pay Down', 'Premium', 'Bond Coupon', 'UnRealized PnL'], c)))) AS extra_columns
  FROM books b LEFT JOIN h ON h.workbook = b.workbook
)
SELECT workbook, missing_columns, extra_columns, len(missing_columns) = 0 AS ok FROM j
