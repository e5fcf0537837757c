"""ledgerline: account-level P&L reporting and reconciliation on Spark.

Loads dated realized and daily P&L feeds and position workbooks, keeps the
accounts of interest, sums the measures per account with exact decimals,
appends totals, and compares the realized and daily books, for one run or
the whole feed history, as DataFrame jobs.
"""
