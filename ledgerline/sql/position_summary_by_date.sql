-- Six P&L measures per statement date and account across workbooks, with a
-- total per date, from workbooks that pass.
WITH h AS (SELECT workbook, cells AS header FROM statement_cells WHERE sheet_no = 1 AND row_no = 4),
ok_layout AS (
  SELECT workbook FROM h WHERE len(list_filter(['Account', 'Cusip', 'Currency', 'Description', 'Coupon', 'Maturity Date', 'Open Position', 'Open Avg Price', 'Open Position Interest Per Unit', 'Close Position', 'Close Avg Price', 'Close Position Interest Per Unit', 'Market Price', 'Pool Factor', 'No Of Tickets', 'PnL', 'Bond Interest', 'Principle Pay Down', 'Premium', 'Bond Coupon', 'UnRealized PnL'], lambda c: NOT list_contains(header, c))) = 0
),
named AS (
  SELECT d.workbook,
         CASE WHEN coalesce(list_position(h.header, 'Account'), 0) > 0 THEN d.cells[list_position(h.header, 'Account')] END AS Account,
         CASE WHEN coalesce(list_position(h.header, 'PnL'), 0) > 0 THEN d.cells[list_position(h.header, 'PnL')] END AS PnL,
         CASE WHEN coalesce(list_position(h.header, 'Bond Interest'), 0) > 0 THEN d.cells[list_position(h.header, 'Bond Interest')] END AS BondInterest,
         CASE WHEN coalesce(list_position(h.header, 'Principle Pay Down'), 0) > 0 THEN d.cells[list_position(h.header, 'Principle Pay Down')] END AS PrinciplePayDown,
         CASE WHEN coalesce(list_position(h.header, 'Premium'), 0) > 0 THEN d.cells[list_position(h.header, 'Premium')] END AS Premium,
         CASE WHEN coalesce(list_position(h.header, 'Bond Coupon'), 0) > 0 THEN d.cells[list_position(h.header, 'Bond Coupon')] END AS BondCoupon,
         CASE WHEN coalesce(list_position(h.header, 'UnRealized PnL'), 0) > 0 THEN d.cells[list_position(h.header, 'UnRealized PnL')] END AS UnRealizedPnL
  FROM statement_cells d JOIN h ON h.workbook = d.workbook
  WHERE d.sheet_no = 1 AND d.row_no > 4 AND d.workbook IN (SELECT workbook FROM ok_layout)
),
kept AS (
  SELECT workbook, Account,
         CASE WHEN NOT (PnL IS NULL OR PnL IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(PnL, '#')) AND regexp_full_match(PnL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(PnL AS DECIMAL(24,6)) END AS PnL,
         CASE WHEN NOT (BondInterest IS NULL OR BondInterest IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(BondInterest, '#')) AND regexp_full_match(BondInterest, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(BondInterest AS DECIMAL(24,6)) END AS BondInterest,
         CASE WHEN NOT (PrinciplePayDown IS NULL OR PrinciplePayDown IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(PrinciplePayDown, '#')) AND regexp_full_match(PrinciplePayDown, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(PrinciplePayDown AS DECIMAL(24,6)) END AS PrinciplePayDown,
         CASE WHEN NOT (Premium IS NULL OR Premium IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(Premium, '#')) AND regexp_full_match(Premium, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(Premium AS DECIMAL(24,6)) END AS Premium,
         CASE WHEN NOT (BondCoupon IS NULL OR BondCoupon IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(BondCoupon, '#')) AND regexp_full_match(BondCoupon, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(BondCoupon AS DECIMAL(24,6)) END AS BondCoupon,
         CASE WHEN NOT (UnRealizedPnL IS NULL OR UnRealizedPnL IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(UnRealizedPnL, '#')) AND regexp_full_match(UnRealizedPnL, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(UnRealizedPnL AS DECIMAL(24,6)) END AS UnRealizedPnL,
         (NOT (PnL IS NULL OR PnL IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(PnL, '#')) AND NOT regexp_full_match(PnL, '[+-]?[0-9]+([.][0-9]+)?')) OR (NOT (BondInterest IS NULL OR BondInterest IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(BondInterest, '#')) AND NOT regexp_full_match(BondInterest, '[+-]?[0-9]+([.][0-9]+)?')) OR (NOT (PrinciplePayDown IS NULL OR PrinciplePayDown IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(PrinciplePayDown, '#')) AND NOT regexp_full_match(PrinciplePayDown, '[+-]?[0-9]+([.][0-9]+)?')) OR (NOT (Premium IS NULL OR Premium IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(Premium, '#')) AND NOT regexp_full_match(Premium, '[+-]?[0-9]+([.][0-9]+)?')) OR (NOT (BondCoupon IS NULL OR BondCoupon IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(BondCoupon, '#')) AND NOT regexp_full_match(BondCoupon, '[+-]?[0-9]+([.][0-9]+)?')) OR (NOT (UnRealizedPnL IS NULL OR UnRealizedPnL IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(UnRealizedPnL, '#')) AND NOT regexp_full_match(UnRealizedPnL, '[+-]?[0-9]+([.][0-9]+)?')) AS bad
  FROM named WHERE NOT (Account IS NULL OR Account IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') OR starts_with(Account, '#'))
),
ok AS (SELECT workbook FROM ok_layout WHERE workbook NOT IN (SELECT workbook FROM kept WHERE bad)),
acct AS (
  SELECT try_strptime(regexp_extract(workbook, '_([0-9]{8})\.xlsx$', 1), '%Y%m%d')::DATE AS statement_date, Account, CAST(coalesce(sum(PnL), 0) AS DECIMAL(38,6)) AS PnL, CAST(coalesce(sum(BondInterest), 0) AS DECIMAL(38,6)) AS BondInterest, CAST(coalesce(sum(PrinciplePayDown), 0) AS DECIMAL(38,6)) AS PrinciplePayDown, CAST(coalesce(sum(Premium), 0) AS DECIMAL(38,6)) AS Premium, CAST(coalesce(sum(BondCoupon), 0) AS DECIMAL(38,6)) AS BondCoupon, CAST(coalesce(sum(UnRealizedPnL), 0) AS DECIMAL(38,6)) AS UnRealizedPnL
  FROM kept WHERE workbook IN (SELECT workbook FROM ok)
  GROUP BY ALL
),
groups AS (SELECT DISTINCT try_strptime(regexp_extract(workbook, '_([0-9]{8})\.xlsx$', 1), '%Y%m%d')::DATE AS statement_date FROM ok)
SELECT statement_date, Account, false AS is_total, PnL, BondInterest, PrinciplePayDown, Premium, BondCoupon, UnRealizedPnL FROM acct
UNION ALL
SELECT g.statement_date, 'Total', true, CAST(coalesce(sum(a.PnL), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.BondInterest), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.PrinciplePayDown), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.Premium), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.BondCoupon), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(a.UnRealizedPnL), 0) AS DECIMAL(38,6))
FROM groups g LEFT JOIN acct a ON a.statement_date = g.statement_date
GROUP BY g.statement_date
