"""Job entry points: each takes a SparkSession and the folder holding the
input tables, and returns the job's result as a DataFrame.

Jobs that keep a stored table (typed feeds, histories, per-run reports,
exports) write it under the session's checkpoint folder (see
``ledgerline.storage``) and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import layout
from ledgerline.functions.columns import format_accounting
from ledgerline.operators.reconcile import reconcile
from ledgerline.plans import dollars, history, ledger, quality, runs, securities, statements, typed
from ledgerline.sources.feeds import current_deliveries as _current_deliveries
from ledgerline.sources.feeds import current_of_feed, rows_of_current
from ledgerline.sources.tables import Tables
from ledgerline.sources.workbooks import scan_workbooks
from ledgerline.storage import PartTable, store_table, table_location

SUMMARY_COLUMNS = {
    "realized": ["Account", "is_total", *layout.REALIZED_MEASURES],
    "daily": ["AccountNumber", "is_total", *layout.DAILY_MEASURES],
    "daily_mtd": ["AccountNumber", "is_total", *layout.DAILY_MTD_MEASURES],
}
RECON_COLUMNS = ["Account", "is_total"] + [
    f"{side}_{m}" for m in layout.COMPARED_MEASURES for side in ("RealizedPL", "DailyPL", "Difference")
]


def _store(df: DataFrame, spark: SparkSession, source: str, name: str, partition_by: list[str], columns: list[str]) -> DataFrame:
    """Store the job's result in place of its earlier one and return it."""
    return store_table(df.select(*columns), table_location(spark, source, name), partition_by)


def _store_runs(df: DataFrame, spark: SparkSession, source: str, name: str, columns: list[str]) -> DataFrame:
    """Store the reports of all runs, in the order of ``run_id``, in place of earlier ones and return them.

    There are as many runs as requests, too many for a folder each."""
    return store_table(df.select(*columns), table_location(spark, source, name), order_by=["run_id"])


def _list_problems(problems: DataFrame, spark: SparkSession, source: str, name: str) -> None:
    """Store what a job left out, with the reason, beside the job's table."""
    store_table(problems, table_location(spark, source, name))


# ---------------------------------------------------------------- deliveries

CURRENT_COLUMNS = ["path", "entity", "feed", "business_date", "delivery_id", "received_at", "deliveries"]


def current_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Latest delivery per feed path, upserted into a stored table with a
    part for each business month.

    Only the months whose content changed since the stored version are
    rewritten, and all of them change together, so a rerun after new
    deliveries updates rows in place and a path keeps exactly one row.
    """
    month = F.coalesce(F.date_format("business_date", "yyyy-MM"), F.lit("undated"))
    fresh = _current_deliveries(Tables(spark, source).feed_files).select(*CURRENT_COLUMNS)
    table = PartTable(spark, table_location(spark, source, "current_deliveries"))
    changed = fresh.join(table.read(fresh.schema), ["path", "delivery_id", "deliveries"], "left_anti")
    # the changed months are few (at most one per new delivery)
    months = [r[0] for r in changed.select(month).distinct().collect()]
    if months:
        table.put_by(fresh.withColumn("month", month).where(F.col("month").isin(months)), "month", months)
    return table.read(fresh.schema)


# ------------------------------------------------------------- typed feeds

def _typed(spark, source, feed):
    t = Tables(spark, source)
    rows = t.realized_rows if feed == layout.REALIZED else t.daily_rows
    name = "realized_feed_typed" if feed == layout.REALIZED else "daily_feed_typed"
    lines = rows_of_current(rows, current_of_feed(t.feed_files, feed))
    return typed.store_typed_rows(lines, feed, *(table_location(spark, source, name + end) for end in ("", "_quarantine")))


def realized_feed_typed(spark: SparkSession, source: str) -> DataFrame:
    """Typed rows of the current RealizedPL deliveries, stored partitioned by
    business date; rows with malformed amounts go to a quarantine table as they are."""
    return _typed(spark, source, layout.REALIZED)


def daily_feed_typed(spark: SparkSession, source: str) -> DataFrame:
    """Typed rows of the current DailyPL deliveries, stored partitioned by
    business date; rows with malformed amounts go to a quarantine table as they are."""
    return _typed(spark, source, layout.DAILY)


def feed_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Malformed amount text of current deliveries, per delivery, column and
    value."""
    t = Tables(spark, source)
    return typed.feed_quarantine(t.feed_files, t.realized_rows, t.daily_rows)


def delivery_control_totals(spark: SparkSession, source: str) -> DataFrame:
    """Line counts, missing keys, malformed cells and amount sums per current
    delivery."""
    t = Tables(spark, source)
    return typed.delivery_control_totals(t.feed_files, t.realized_rows, t.daily_rows)


def repeated_feed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Current deliveries that repeat identical lines."""
    t = Tables(spark, source)
    return typed.repeated_feed_lines(t.feed_files, t.realized_rows, t.daily_rows)


def feed_layout_check(spark: SparkSession, source: str) -> DataFrame:
    """Header of each current delivery against the feed's known columns."""
    return typed.feed_layout_check(Tables(spark, source).feed_files)


# ------------------------------------------------------------------ quality

def near_miss_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Feed keys that miss the allow-list only by blanks or letter case."""
    t = Tables(spark, source)
    return quality.near_miss_accounts(t.feed_files, t.realized_rows, t.daily_rows, t.account_list)


def listed_account_activity(spark: SparkSession, source: str) -> DataFrame:
    """Lines and date span per account-list entry."""
    t = Tables(spark, source)
    return quality.listed_account_activity(t.feed_files, t.realized_rows, t.daily_rows, t.account_list)


def silent_listed_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Listed accounts without any line per feed and business date."""
    t = Tables(spark, source)
    return quality.silent_listed_accounts(t.feed_files, t.realized_rows, t.daily_rows, t.account_list)


def missing_feed_files(spark: SparkSession, source: str) -> DataFrame:
    """Expected feed files that never arrived."""
    return quality.missing_feed_files(Tables(spark, source).feed_files)


def resend_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Per-account changes between a file's first and current delivery."""
    t = Tables(spark, source)
    return quality.resend_restatements(t.feed_files, t.realized_rows, t.daily_rows)


# ---------------------------------------------------------------- histories

def _sums(spark, t: Tables, feed: str) -> DataFrame:
    """Stored sums per delivery and account of ``feed``, with new deliveries added."""
    lines = t.realized_rows if feed == layout.REALIZED else t.daily_rows
    table = PartTable(spark, table_location(spark, t.root, f"delivery_sums_{feed}"))
    return ledger.delivery_sums(table, t.feed_files, lines, feed)


def _history_store(spark, source, name, summary: history.Summary, key, measures):
    cols = ["business_date", key, "is_total", *measures]
    _list_problems(summary.left_out, spark, source, name + "_left_out")
    out = _store(summary.rows, spark, source, name, ["business_date"], cols)
    return out.orderBy("business_date", "is_total", key)


def realized_pl_history(spark: SparkSession, source: str) -> DataFrame:
    """Realized P&L per listed account and business date with totals, stored
    partitioned by business date."""
    t = Tables(spark, source)
    s = history.realized_pl_history(t.feed_files, _sums(spark, t, layout.REALIZED), t.account_list, summed=True)
    return _history_store(spark, source, "realized_pl_history", s, layout.REALIZED_KEY, layout.REALIZED_MEASURES)


def daily_pl_history(spark: SparkSession, source: str) -> DataFrame:
    """Daily P&L per listed account and business date with totals, stored
    partitioned by business date."""
    t = Tables(spark, source)
    s = history.daily_pl_history(t.feed_files, _sums(spark, t, layout.DAILY), t.account_list, summed=True)
    return _history_store(spark, source, "daily_pl_history", s, layout.DAILY_KEY, layout.DAILY_MEASURES)


def daily_pl_in_dollars(spark: SparkSession, source: str) -> DataFrame:
    """Daily P&L per listed account and business date in US dollars, stored
    partitioned by business date."""
    t = Tables(spark, source)
    s = dollars.daily_pl_in_dollars(t.feed_files, t.daily_rows, t.account_list, t.fx_rates)
    return _history_store(spark, source, "daily_pl_in_dollars", s, layout.DAILY_KEY, [*layout.DAILY_MEASURES, "unconverted_lines"])


def value_at_risk_backtest(spark: SparkSession, source: str) -> DataFrame:
    """One-day value at risk per listed account in US dollars, and the dates
    whose loss exceeded it."""
    return dollars.value_at_risk_backtest(daily_pl_in_dollars(spark, source)).orderBy("business_date", "is_total", layout.DAILY_KEY)


def daily_mtd_history(spark: SparkSession, source: str) -> DataFrame:
    """Today and month-to-date daily P&L per listed account and business
    date with totals, stored partitioned by business date."""
    t = Tables(spark, source)
    s = history.daily_mtd_history(t.feed_files, _sums(spark, t, layout.DAILY), t.account_list, summed=True)
    return _history_store(spark, source, "daily_mtd_history", s, layout.DAILY_KEY, layout.DAILY_MTD_MEASURES)


def book_versions(spark: SparkSession, source: str) -> DataFrame:
    """Every version of the books, file by file, with the time it held."""
    t = Tables(spark, source)
    out = ledger.book_versions(t.feed_files, {feed: _sums(spark, t, feed) for feed in layout.FEEDS})
    return store_table(out, table_location(spark, source, "book_versions"))


def month_end_close(spark: SparkSession, source: str) -> DataFrame:
    """Realized P&L per listed account and month as known at its close, with
    later corrections as adjustments, stored partitioned by month."""
    t = Tables(spark, source)
    accounts = history.listed_accounts(t.account_list, history.DEFAULT_LIST)
    out, malformed = ledger.month_end_close(t.feed_files, _sums(spark, t, layout.REALIZED), accounts)
    _list_problems(malformed, spark, source, "month_end_close_malformed")
    columns = ["month", "Account", "is_total", *[c for m in layout.REALIZED_MEASURES for c in (m, f"Adjustment_{m}")]]
    return _store(out, spark, source, "month_end_close", ["month"], columns).orderBy("month", "is_total", "Account")


def _reconciliation(spark, source, by=("business_date",)):
    t = Tables(spark, source)
    return history.reconciliation_history(
        t.feed_files, _sums(spark, t, layout.REALIZED), _sums(spark, t, layout.DAILY), t.account_list, by=by, summed=True)


def reconciliation_history(spark: SparkSession, source: str) -> DataFrame:
    """Realized-versus-daily reconciliation per listed account and business
    date, stored partitioned by business date (a rerun replaces only its own
    dates)."""
    s = _reconciliation(spark, source)
    _list_problems(s.left_out, spark, source, "reconciliation_history_left_out")
    out = _store(s.rows, spark, source, "reconciliation_history", ["business_date"], ["business_date", *RECON_COLUMNS])
    return out.orderBy("business_date", "is_total", "Account")


def entity_reconciliation_history(spark: SparkSession, source: str) -> DataFrame:
    """Reconciliation per business date, entity and listed account."""
    s = _reconciliation(spark, source, by=("business_date", "entity"))
    return s.rows.select("business_date", "entity", *RECON_COLUMNS).orderBy("business_date", "entity", "is_total", "Account")


def entity_realized_summary(spark: SparkSession, source: str) -> DataFrame:
    """Realized P&L per listed account, business date and entity with a
    total per date and entity."""
    t = Tables(spark, source)
    s = history.realized_pl_history(t.feed_files, _sums(spark, t, layout.REALIZED), t.account_list, summed=True, by=("business_date", "entity"))
    return s.rows.select("business_date", "entity", "Account", "is_total", *layout.REALIZED_MEASURES).orderBy(
        "business_date", "entity", "is_total", "Account")


def currency_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    """Daily P&L per listed account, business date and currency."""
    t = Tables(spark, source)
    return history.currency_daily_summary(t.feed_files, t.daily_rows, t.account_list).select(
        "business_date", "Currency", "AccountNumber", "is_total", *layout.DAILY_MEASURES
    ).orderBy("business_date", "Currency", "is_total", "AccountNumber")


def _realized_rows_history(spark, source) -> DataFrame:
    t = Tables(spark, source)
    return history.realized_pl_history(t.feed_files, _sums(spark, t, layout.REALIZED), t.account_list, summed=True).rows


def realized_pl_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Realized P&L per listed account and calendar month."""
    out = history.realized_pl_by_month(_realized_rows_history(spark, source))
    return out.select("month", "Account", "is_total", *layout.REALIZED_MEASURES).orderBy("month", "is_total", "Account")


def realized_pl_all_dates(spark: SparkSession, source: str) -> DataFrame:
    """Realized P&L per listed account over the whole history."""
    out = history.realized_pl_all_dates(_realized_rows_history(spark, source))
    return out.select("Account", "is_total", *layout.REALIZED_MEASURES).orderBy("is_total", "Account")


def account_day_sums(spark: SparkSession, source: str) -> DataFrame:
    """Realized measures per business date, entity and account (all
    accounts)."""
    t = Tables(spark, source)
    return history.account_day_sums(typed.typed_feed(t.feed_files, t.realized_rows, layout.REALIZED))


def reconciliation_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Accounts and dates where the realized and daily books disagree."""
    return history.reconciliation_breaks(_reconciliation(spark, source).rows).orderBy("business_date", "Account")


def break_summary_by_date(spark: SparkSession, source: str) -> DataFrame:
    """Matched, disagreeing and one-sided accounts per reconciled date."""
    return history.break_summary_by_date(_reconciliation(spark, source).rows).orderBy("business_date")


def break_age(spark: SparkSession, source: str) -> DataFrame:
    """How many consecutive reconciled dates each break has lasted."""
    return history.break_age(_reconciliation(spark, source).rows)


# --------------------------------------------------------------------- runs

def _book(spark, source) -> runs.RunBook:
    t = Tables(spark, source)
    return runs.RunBook(t.report_runs, t.feed_files, t.realized_rows, t.daily_rows, t.account_list)


def previous_business_day(spark: SparkSession, source: str) -> DataFrame:
    """Feed date of every report request."""
    return runs.previous_business_day_of_runs(Tables(spark, source).report_runs)


def run_feed_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Files each request needs and the delivery available when it ran."""
    t = Tables(spark, source)
    return runs.run_feed_resolution(t.report_runs, t.feed_files).select(
        "run_id", "entity", "feed", "feed_date", "file_name", "delivery_id"
    )


def run_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Status, failure reason and missing files of every report request."""
    return _book(spark, source).outcomes()


def stale_run_reports(spark: SparkSession, source: str) -> DataFrame:
    """Requests whose input files were redelivered after they ran."""
    t = Tables(spark, source)
    return runs.stale_run_reports(t.report_runs, t.feed_files)


def late_feed_files(spark: SparkSession, source: str) -> DataFrame:
    """Files first delivered after a request that needed them."""
    t = Tables(spark, source)
    return runs.late_feed_files(t.report_runs, t.feed_files)


def _run_report(spark, source, report, name, columns):
    df = _book(spark, source).report(report)
    out = _store_runs(df, spark, source, name, ["run_id", *columns])
    return out.orderBy("run_id", "is_total", columns[0])


def realized_pl_report(spark: SparkSession, source: str) -> DataFrame:
    """Realized P&L report of every 'realized' request, stored per run."""
    return _run_report(spark, source, "realized", "realized_pl_report", SUMMARY_COLUMNS["realized"])


def daily_pl_report(spark: SparkSession, source: str) -> DataFrame:
    """Daily P&L report of every 'daily' request, stored per run."""
    return _run_report(spark, source, "daily", "daily_pl_report", SUMMARY_COLUMNS["daily"])


def daily_mtd_pl_report(spark: SparkSession, source: str) -> DataFrame:
    """Daily and month-to-date P&L report of every 'daily_mtd' request,
    stored per run."""
    return _run_report(spark, source, "daily_mtd", "daily_mtd_pl_report", SUMMARY_COLUMNS["daily_mtd"])


def reconcile_report(spark: SparkSession, source: str) -> DataFrame:
    """Realized-versus-daily comparison of every 'reconcile' request, stored
    per run."""
    return _run_report(spark, source, "reconcile", "reconcile_report", RECON_COLUMNS)


def run_reports_from_files(spark: SparkSession, root: str, source: str) -> DataFrame:
    """The morning job on the feed files under ``root``: the realized report,
    the daily report and their comparison for every 'reconcile' request in
    ``source``.

    Stores each report, and the failed runs with the reason, in place of
    earlier ones; returns the comparison with both feeds' third measure."""
    t = Tables(spark, source)
    requests = t.report_runs.where(F.col("report") == "reconcile")
    book = runs.run_from_files(spark, root, requests, t.account_list)
    failed = book.outcomes(["reconcile"]).where(F.col("reason").isNotNull())
    _list_problems(failed.select("run_id", "reason"), spark, source, "morning_run_failed")
    ok, sides = book.ok_runs("reconcile"), {}
    for feed in layout.FEEDS:
        summary = book.summary("reconcile", feed, ok)
        sides[feed] = _store_runs(summary, spark, source, f"morning_run_{feed}", summary.columns)
    out = reconcile(sides[layout.REALIZED], sides[layout.DAILY], by=["run_id"])
    for feed, measure in ((layout.REALIZED, "TodayCouponPayment"), (layout.DAILY, "TodayTotalPL")):
        own = sides[feed].select("run_id", "is_total", F.col(layout.FEED_KEY[feed]).alias("Account"), F.col(measure).alias(f"{feed}_{measure}"))
        out = out.join(own, ["run_id", "is_total", "Account"], "left")
    columns = ["run_id", *RECON_COLUMNS, "RealizedPL_TodayCouponPayment", "DailyPL_TodayTotalPL"]
    return _store_runs(out, spark, source, "morning_run", columns).orderBy("run_id", "is_total", "Account")


def position_summary_from_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Position summary of the workbook files under ``root``, stored per
    workbook with the failing ones listed apart."""
    return _position_summary(spark, scan_workbooks(spark, root), root)


# ------------------------------------------------------------------ display

def accounting_format(spark: SparkSession, source: str) -> DataFrame:
    """The realized P&L report with amounts as accounting display text."""
    df = _book(spark, source).report("realized")
    return df.select("run_id", "Account", "is_total",
                     *[format_accounting(m).alias(m) for m in layout.REALIZED_MEASURES])


def reconciliation_export(spark: SparkSession, source: str) -> DataFrame:
    """Each reconcile run's comparison as display text, written as one CSV
    file (with header) per run, in the desk's column order with a blank
    spacer column."""
    from ledgerline.sources.csv_feeds import write_csv_per_group

    df = _book(spark, source).report("reconcile")
    amounts = [c for c in RECON_COLUMNS if c not in ("Account", "is_total")]
    shown = df.select("run_id", "Account", "is_total", *[format_accounting(c).alias(c) for c in amounts])
    cols = ["run_id", "Account", "is_total", *amounts[:3], "spacer", *amounts[3:]]
    shown = shown.withColumn("spacer", F.lit("")).select(*cols)
    write_csv_per_group(shown, table_location(spark, source, "reconciliation_export"), "run_id", order=("is_total", "Account"))
    return shown.orderBy("run_id", "is_total", "Account")


# --------------------------------------------------------------- workbooks

def statement_rows(spark: SparkSession, source: str) -> DataFrame:
    """Named first-sheet rows of every position workbook."""
    return statements.statement_rows(Tables(spark, source).statement_cells)


def statement_layout_check(spark: SparkSession, source: str) -> DataFrame:
    """Header of every position workbook against the 21 known columns."""
    return statements.statement_layout_check(Tables(spark, source).statement_cells)


def position_summary_report(spark: SparkSession, source: str) -> DataFrame:
    """Six P&L measures per workbook and account with a total, stored per
    workbook; failing workbooks are listed apart."""
    return _position_summary(spark, Tables(spark, source).statement_cells, source)


def _position_summary(spark, cells, source) -> DataFrame:
    summary, failed = statements.position_summary(cells)
    _list_problems(failed, spark, source, "position_summary_report_failed")
    cols = ["workbook", "Account", "is_total", *statements.MEASURES_OUT]
    out = _store(summary, spark, source, "position_summary_report", ["workbook"], cols)
    return out.orderBy("workbook", "is_total", "Account")


def position_summary_by_date(spark: SparkSession, source: str) -> DataFrame:
    """Six P&L measures per statement date and account with a total."""
    summary, _ = statements.position_summary(Tables(spark, source).statement_cells, by_date=True)
    return summary.select("statement_date", "Account", "is_total", *statements.MEASURES_OUT).orderBy(
        "statement_date", "is_total", "Account")


def rerun_differences(spark: SparkSession, source: str) -> DataFrame:
    """Differences between a repeated report request and the one before it."""
    return runs.rerun_differences(_book(spark, source)).orderBy("report", "later_run_id", "is_total", "account", "measure")


def mtd_rollforward_check(spark: SparkSession, source: str) -> DataFrame:
    """Reported month-to-date P&L against the running sum of the daily
    figures, per listed account and business date."""
    t = Tables(spark, source)
    h = history.daily_mtd_history(t.feed_files, _sums(spark, t, layout.DAILY), t.account_list, summed=True)
    return history.mtd_rollforward_check(h.rows, h.left_out).orderBy("business_date", "AccountNumber")


def delivery_lateness_by_entity(spark: SparkSession, source: str) -> DataFrame:
    """Hours after the business day's close that feed files land, per entity
    and feed."""
    return quality.delivery_lateness_by_entity(Tables(spark, source).feed_files).orderBy("entity", "feed")


def account_coverage_by_desk(spark: SparkSession, source: str) -> DataFrame:
    """Listed accounts that trade, and lines, per list and desk."""
    t = Tables(spark, source)
    return quality.account_coverage_by_desk(t.feed_files, t.realized_rows, t.daily_rows, t.account_list).orderBy(
        "list_name", "desk")


def position_vs_feed_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Weekly position statements against the realized feed of their week."""
    t = Tables(spark, source)
    realized = typed.typed_feed(t.feed_files, t.realized_rows, layout.REALIZED)
    return statements.position_vs_feed(t.statement_cells, realized).orderBy("entity", "statement_date", "Account")


def account_pl_trend(spark: SparkSession, source: str) -> DataFrame:
    """Realized P&L per listed account and date with rolling sums and the
    day's rank."""
    t = Tables(spark, source)
    return history.account_pl_trend(t.feed_files, t.realized_rows, t.account_list).orderBy("business_date", "day_rank", "Account")


def coupon_cash_vs_accrual(spark: SparkSession, source: str) -> DataFrame:
    """Coupons accrued, paid and never paid per listed account and month."""
    t = Tables(spark, source)
    return securities.coupon_cash_vs_accrual(t.feed_files, t.realized_rows, t.account_list).orderBy("month", "Account")


def security_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Securities on which the realized and daily books differ; dates and
    entities that cannot be compared are listed apart."""
    t = Tables(spark, source)
    s = securities.security_breaks(t.feed_files, t.realized_rows, t.daily_rows, t.account_list)
    _list_problems(s.left_out, spark, source, "security_breaks_left_out")
    return s.rows.orderBy("business_date", "entity", "Account", "CUSIP")
