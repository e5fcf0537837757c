"""Fixed vocabulary of the desk's feeds and workbooks.

Column names, missing-value tokens and name patterns that the feeds and
position workbooks use.  Every job refers to these lists instead of spelling
column names inline, so a layout change is made in one place.
"""

from __future__ import annotations

# Feed types, as they appear in feed file names.
REALIZED = "RealizedPL"
DAILY = "DailyPL"
FEEDS = (REALIZED, DAILY)

# Texts that mean "no value" in a feed cell or workbook cell (exact,
# case-sensitive).  These are the default missing-value markers of the
# spreadsheet and CSV tools the desk's sources are produced with.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Plain amount text: optional sign, digits, optional point and digits.
PLAIN_AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Amount type of a typed feed cell and of a summed measure.
AMOUNT_TYPE = "decimal(24,6)"
SUM_TYPE = "decimal(38,6)"

# File name of a feed delivery: <ENT>_<Feed>_<yyyyMMdd>.csv, stored under
# inbound/<ENT>/<yyyy>/.
FEED_FILE_PATTERN = r"^inbound/[^/]+/[^/]+/([A-Z]{3})_(RealizedPL|DailyPL)_([0-9]{8})\.csv$"

# RealizedPL feed: key, descriptive text and the 15 amount columns.
REALIZED_KEY = "Account"
REALIZED_TEXT = ("CUSIP",)
REALIZED_AMOUNTS = (
    "TodayRealizedPL",
    "TodayCouponInterest",
    "TodayCouponPayment",
    "Today_FundingInterest",
    "TodayPrincipalPaydown",
    "MTDRealizedPL",
    "MTDFundingInterest",
    "MTDCouponInterest",
    "MTDCouponPayment",
    "MTDPrincipalPaydown",
    "YTDRealizedPL",
    "YTDFundingInterest",
    "YTDCouponInterest",
    "YTDCouponPayment",
    "YTDPrincipalPaydown",
)
REALIZED_COLUMNS = (REALIZED_KEY,) + REALIZED_TEXT + REALIZED_AMOUNTS

# DailyPL feed: key, descriptive text, numbers that are not P&L, and the 15
# P&L amount columns.
DAILY_KEY = "AccountNumber"
DAILY_TEXT = (
    "OfficeRR",
    "Currency",
    "CUSIP",
    "Sedol",
    "Symbol",
    "SecurityType",
    "SecurityDescription",
)
DAILY_NUMBERS = (
    "ClosingPrice",
    "factor",
    "Rate",
    "TradeQuantity",
    "TradeMarketValue",
    "SettleQuantity",
    "SettleMarketValue",
)
DAILY_AMOUNTS = (
    "TodayUnrealizedPL",
    "TodayRealizedPL",
    "TodayCouponInterest",
    "TodayFundingInterest",
    "TodayTotalPL",
    "MTDUnrealizedPL",
    "MTDRealizedPL",
    "MTDCouponInterest",
    "MTDFundingInterest",
    "MTDTotalPL",
    "YTDUnrealizedPL",
    "YTDRealizedPL",
    "YTDCouponInterest",
    "YTDFundingInterest",
    "YTDTotalPL",
)
DAILY_COLUMNS = (DAILY_KEY,) + DAILY_TEXT + DAILY_NUMBERS + DAILY_AMOUNTS

# Measures summed by each report.
REALIZED_MEASURES = ("TodayRealizedPL", "TodayCouponInterest", "TodayCouponPayment")
DAILY_MEASURES = ("TodayRealizedPL", "TodayCouponInterest", "TodayTotalPL")
DAILY_MTD_MEASURES = (
    "TodayUnrealizedPL",
    "TodayRealizedPL",
    "TodayCouponInterest",
    "TodayTotalPL",
    "MTDUnrealizedPL",
    "MTDRealizedPL",
    "MTDCouponInterest",
    "MTDTotalPL",
)
# Measures compared by the reconciliation (present in both feeds).
COMPARED_MEASURES = ("TodayRealizedPL", "TodayCouponInterest")

FEED_KEY = {REALIZED: REALIZED_KEY, DAILY: DAILY_KEY}
FEED_AMOUNTS = {REALIZED: REALIZED_AMOUNTS, DAILY: DAILY_AMOUNTS}
FEED_COLUMNS = {REALIZED: REALIZED_COLUMNS, DAILY: DAILY_COLUMNS}

# Position summary workbook, first sheet: header row and known columns.
STATEMENT_HEADER_ROW = 4
STATEMENT_KEY = "Account"
STATEMENT_COLUMNS = (
    "Account",
    "Cusip",
    "Currency",
    "Description",
    "Coupon",
    "Maturity Date",
    "Open Position",
    "Open Avg Price",
    "Open Position Interest Per Unit",
    "Close Position",
    "Close Avg Price",
    "Close Position Interest Per Unit",
    "Market Price",
    "Pool Factor",
    "No Of Tickets",
    "PnL",
    "Bond Interest",
    "Principle Pay Down",
    "Premium",
    "Bond Coupon",
    "UnRealized PnL",
)
STATEMENT_MEASURES = (
    "PnL",
    "Bond Interest",
    "Principle Pay Down",
    "Premium",
    "Bond Coupon",
    "UnRealized PnL",
)
# Workbook file name ends in the statement date: ..._<yyyyMMdd>.xlsx
STATEMENT_DATE_PATTERN = r"_([0-9]{8})\.xlsx$"

TOTAL_LABEL = "Total"


def output_name(column: str) -> str:
    """Workbook header name as an output column name (spaces removed)."""
    return column.replace(" ", "")
