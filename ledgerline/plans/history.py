"""P&L summaries for every business date in the feeds.

Plan, for each feed:

1. The current deliveries of the feed (a small catalog, broadcast after a
   size check).
2. The row table is cut to listed accounts (semi join with the allow-list)
   and to current deliveries, then summed per delivery and account with a
   count of lines holding malformed text in a summed measure.  The map-side
   partial aggregation collapses a hot account before the shuffle.
3. Everything after that works on per-account sums, which are orders of
   magnitude smaller than the rows: a date is left out when a summed measure
   is in none of its files' headers or a kept line is malformed; totals are
   appended per date (zero totals for dates without kept rows); the two
   feeds are reconciled by a full outer join of their summaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import layout
from ledgerline.functions.columns import amount, is_malformed, sum_amount
from ledgerline.operators.reconcile import reconcile
from ledgerline.operators.sizing import checked_broadcast
from ledgerline.operators.summary import with_total
from ledgerline.plans import ledger
from ledgerline.sources.feeds import current_of_feed
from ledgerline.storage import materialize

DEFAULT_LIST = "core_pl"


@dataclass
class Summary:
    """A dated summary and the dates it leaves out (business_date, reason)."""

    rows: DataFrame
    left_out: DataFrame


def listed_accounts(account_list: DataFrame, list_name: str) -> DataFrame:
    """Distinct accounts of one list, as a one-column frame ``account``."""
    return account_list.where(F.col("list_name") == list_name).select("account").distinct()


def bad_line(measures: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.coalesce(is_malformed(m), F.lit(False)) for m in measures])


def delivery_account_sums(
    rows: DataFrame,
    feed: str,
    measures: Sequence[str],
    accounts: DataFrame | None = None,
    deliveries: DataFrame | None = None,
    check: Sequence[str] | None = None,
    checks: dict | None = None,
) -> DataFrame:
    """Exact sums of ``measures`` per (delivery_id, key), with ``bad_lines``
    (lines with malformed text in one of ``check``, default ``measures``) and
    ``lines``.  ``checks`` maps output names to measure lists and replaces
    ``bad_lines`` by one such count per name.

    ``accounts`` (one column) and ``deliveries`` (with ``delivery_id``)
    restrict the rows before aggregation; both are broadcast after a size
    check."""
    key = layout.FEED_KEY[feed]
    checks = dict(checks or {"bad_lines": list(check or measures)})
    needed = dict.fromkeys([*measures, *[m for v in checks.values() for m in v]])
    r = rows.select("delivery_id", key, *needed)
    if accounts is not None:
        acc = checked_broadcast(accounts.select(F.col(accounts.columns[0]).alias("__acc")).distinct())
        r = r.join(acc, F.col(key) == acc["__acc"], "left_semi")
    if deliveries is not None:
        dl = checked_broadcast(deliveries.select("delivery_id").distinct())
        r = r.join(dl, "delivery_id", "left_semi")
    r = r.where(F.col(key).isNotNull())
    return r.groupBy("delivery_id", key).agg(
        *[F.sum(amount(m)).alias(m) for m in measures],
        *[F.count(F.when(bad_line(v), 1)).alias(k) for k, v in checks.items()],
        F.count(F.lit(1)).alias("lines"),
    )


def dates_left_out(current: DataFrame, sums: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Dates (business_date, reason) whose figures are not usable: a measure is
    in none of the headers of ``current``, or ``sums`` counts ``bad_lines``."""
    headers = current.groupBy("business_date").agg(
        *[F.max(F.coalesce(F.array_contains("header", m), F.lit(False))).alias(f"has_{i}") for i, m in enumerate(measures)]
    )
    lacking = headers.where(reduce(lambda a, b: a | b, [~F.col(f"has_{i}") for i in range(len(measures))]))
    malformed = sums.where(F.col("bad_lines") > 0).select("business_date").distinct()
    return lacking.select("business_date", F.lit("missing_measure").alias("reason")).unionByName(
        malformed.select("business_date", F.lit("malformed_amount").alias("reason"))
    )


def feed_summary(
    feed_files: DataFrame,
    rows: DataFrame,
    account_list: DataFrame,
    feed: str,
    measures: Sequence[str],
    list_name: str = DEFAULT_LIST,
    by: Sequence[str] = ("business_date",),
    measures_for_check: Sequence[str] | None = None,
    catalog: DataFrame | None = None,
    summed: bool = False,
) -> Summary:
    """Per-date summary of the listed accounts of one feed.

    ``rows`` are the feed's lines or, if ``summed``, their stored sums per
    delivery and account (``ledger.delivery_sums``), so that no line is read.

    ``by`` must start with ``business_date`` and may add delivery attributes
    such as ``entity``.  A date is left out (for every ``by`` group of that
    date) when one of ``measures_for_check`` (default: ``measures``) is in
    none of the date's file headers, or a kept line holds malformed text in
    one.  ``catalog`` is an already materialized ``current_deliveries``
    frame to reuse (both feeds of a reconciliation share one).
    """
    key = layout.FEED_KEY[feed]
    check = list(measures_for_check or measures)
    # the catalog of current deliveries (one row per file) is computed once
    # and reused by every branch below
    if catalog is None:
        catalog = materialize(current_catalog(feed_files), "catalog")
    current = catalog.where(F.col("feed") == feed).select("delivery_id", "business_date", "entity", "header")
    needed = list(dict.fromkeys([*measures, *check]))
    acc = checked_broadcast(listed_accounts(account_list, list_name).withColumnRenamed("account", "__acc"))
    tag = checked_broadcast(current.select("delivery_id", *by))
    # the only pass over the row table: keep listed accounts (semi join),
    # keep current deliveries and tag their date (inner join), then sum per
    # date and account with map-side partial aggregation; every output below
    # (summary rows, dates left out, stored partitions) reads these
    # materialized sums
    rows = ledger.measured(rows, measures, check) if summed else rows.select("delivery_id", key, *needed)
    per_acct = (
        rows.join(acc, F.col(key) == acc["__acc"], "left_semi")
        .join(tag, "delivery_id")
        .groupBy(*by, key)
        .agg(
            *[F.sum(F.col(m) if summed else amount(m)).alias(m) for m in measures],
            (F.sum("bad_lines") if summed else F.count(F.when(bad_line(check), 1))).alias("bad_lines"),
        )
    )
    per_acct = materialize(per_acct, "account-sums")
    left_out = materialize(dates_left_out(current, per_acct, check), "left-out")
    bad_dates = left_out.select("business_date").distinct()
    ok_groups = current.select(*by).distinct().join(bad_dates, "business_date", "left_anti")
    accounts = per_acct.join(bad_dates, "business_date", "left_anti").select(
        *by, key, *[F.coalesce(F.col(m), F.lit(0)).cast(layout.SUM_TYPE).alias(m) for m in measures]
    )
    out = with_total(accounts, key, measures, by=by, domain=ok_groups)
    return Summary(out, left_out)


def current_catalog(feed_files: DataFrame) -> DataFrame:
    """Current deliveries of both feeds with a valid business date: feed,
    delivery_id, business_date, entity, header."""
    from ledgerline.sources.feeds import current_deliveries

    return current_deliveries(feed_files).where(
        F.col("feed").isin(*layout.FEEDS) & F.col("business_date").isNotNull()
    ).select("feed", "delivery_id", "business_date", "entity", "header")


def realized_pl_history(feed_files, realized_rows, account_list, list_name=DEFAULT_LIST, by=("business_date",), catalog=None, summed=False) -> Summary:
    """Realized P&L (3 measures) per listed account and business date, with
    a total per date."""
    return feed_summary(feed_files, realized_rows, account_list, layout.REALIZED,
                        layout.REALIZED_MEASURES, list_name, by, catalog=catalog, summed=summed)


def daily_pl_history(feed_files, daily_rows, account_list, list_name=DEFAULT_LIST, by=("business_date",), catalog=None, summed=False) -> Summary:
    """Daily P&L (realized, coupon interest, total) per listed account and
    business date, with a total per date."""
    return feed_summary(feed_files, daily_rows, account_list, layout.DAILY,
                        layout.DAILY_MEASURES, list_name, by, catalog=catalog, summed=summed)


def daily_mtd_history(feed_files, daily_rows, account_list, list_name=DEFAULT_LIST, by=("business_date",), summed=False) -> Summary:
    """Today and month-to-date daily P&L (8 measures) per listed account and
    business date, with a total per date."""
    return feed_summary(feed_files, daily_rows, account_list, layout.DAILY,
                        layout.DAILY_MTD_MEASURES, list_name, by, summed=summed)


def reconciliation_history(
    feed_files, realized_rows, daily_rows, account_list, list_name=DEFAULT_LIST, by=("business_date",), summed=False
) -> Summary:
    """Realized-versus-daily reconciliation per listed account for every
    business date that both feeds cover.

    With ``by=("business_date", "entity")`` the comparison is per entity as
    well; a date and entity with files in one feed only keeps that side.
    """
    by = list(by)
    catalog = materialize(current_catalog(feed_files), "catalog")
    realized = realized_pl_history(feed_files, realized_rows, account_list, list_name, by, catalog, summed)
    daily = daily_pl_history(feed_files, daily_rows, account_list, list_name, by, catalog, summed)
    r_dates = catalog.where(F.col("feed") == layout.REALIZED).select("business_date").distinct()
    d_dates = catalog.where(F.col("feed") == layout.DAILY).select("business_date").distinct()
    left_out = realized.left_out.withColumn("feed", F.lit(layout.REALIZED)).unionByName(
        daily.left_out.withColumn("feed", F.lit(layout.DAILY))
    )
    dates = r_dates.join(d_dates, "business_date").join(
        left_out.select("business_date").distinct(), "business_date", "left_anti"
    )
    out = reconcile(
        realized.rows.join(dates, "business_date", "left_semi"),
        daily.rows.join(dates, "business_date", "left_semi"),
        by=by,
    )
    return Summary(out, left_out)


def reconciliation_breaks(history: DataFrame) -> DataFrame:
    """Account rows of a reconciliation history whose books disagree or that
    one book lacks; ``break_kind`` is amount, realized_only or daily_only."""
    a = history.where(~F.col("is_total"))
    diffs = [F.col(f"Difference_{m}") for m in layout.COMPARED_MEASURES]
    is_break = reduce(lambda x, y: x | y, [d.isNull() | (d != 0) for d in diffs])
    # a side present in a summary always carries sums (missing counts as 0)
    kind = (
        F.when(F.col("RealizedPL_TodayRealizedPL").isNull(), "daily_only")
        .when(F.col("DailyPL_TodayRealizedPL").isNull(), "realized_only")
        .otherwise("amount")
    )
    return a.where(is_break).select(
        "business_date", "Account", kind.alias("break_kind"),
        *[f"Difference_{m}" for m in layout.COMPARED_MEASURES],
    )


def break_summary_by_date(history: DataFrame) -> DataFrame:
    """One line per reconciled date: accounts, matched, breaks by kind and
    the total differences (total minus total)."""
    breaks = reconciliation_breaks(history)
    acct = history.where(~F.col("is_total")).groupBy("business_date").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when((F.col("Difference_TodayRealizedPL") == 0) & (F.col("Difference_TodayCouponInterest") == 0), 1)).alias("matched"),
    )
    kinds = breaks.groupBy("business_date").agg(
        F.count(F.when(F.col("break_kind") == "amount", 1)).alias("amount_breaks"),
        F.count(F.when(F.col("break_kind") == "realized_only", 1)).alias("realized_only"),
        F.count(F.when(F.col("break_kind") == "daily_only", 1)).alias("daily_only"),
    )
    totals = history.where(F.col("is_total")).select(
        "business_date",
        F.col("Difference_TodayRealizedPL").alias("total_realized_difference"),
        F.col("Difference_TodayCouponInterest").alias("total_coupon_difference"),
    )
    z = F.lit(0).cast("bigint")
    return (
        totals.join(acct, "business_date", "left")
        .join(kinds, "business_date", "left")
        .select(
            "business_date",
            F.coalesce("accounts", z).alias("accounts"),
            F.coalesce("matched", z).alias("matched"),
            F.coalesce("amount_breaks", z).alias("amount_breaks"),
            F.coalesce("realized_only", z).alias("realized_only"),
            F.coalesce("daily_only", z).alias("daily_only"),
            "total_realized_difference",
            "total_coupon_difference",
        )
    )


def break_age(history: DataFrame) -> DataFrame:
    """For every break, the number of consecutive reconciled dates ending on
    its date on which the same account has been breaking.

    Gaps-and-islands over the reconciled dates: each date gets its rank among
    the reconciled dates, and within an account a run of consecutive ranks
    shares ``rank - row_number``.  The window is partitioned by account, so
    one task holds one account's breaks (one row per reconciled date at most).
    """
    from pyspark.sql import Window as W

    breaks = reconciliation_breaks(history).select("business_date", "Account")
    # one row per reconciled date: ranking them in a single window partition
    # is bounded by the number of business dates, not by the data
    dates = history.select("business_date").distinct()
    ranked = dates.select("business_date", F.dense_rank().over(W.orderBy("business_date")).alias("date_rank"))
    b = breaks.join(ranked, "business_date")
    w = W.partitionBy("Account").orderBy("date_rank")
    b = b.withColumn("island", F.col("date_rank") - F.row_number().over(w))
    wi = W.partitionBy("Account", "island").orderBy("date_rank")
    return b.select(
        "business_date",
        "Account",
        F.row_number().over(wi).cast("int").alias("age"),
        F.first("business_date").over(wi.rowsBetween(W.unboundedPreceding, W.currentRow)).alias("first_break_date"),
    )


def roll_up(history_rows: DataFrame, key: str, measures: Sequence[str], by_expr: dict, order: Sequence[str]) -> DataFrame:
    """Re-sum the account rows of a dated summary over new groups (e.g. a
    month, or everything) and append a total per group."""
    a = history_rows.where(~F.col("is_total"))
    by = list(by_expr)
    sums = a.select(*[e.alias(n) for n, e in by_expr.items()], key, *measures).groupBy(*by, key).agg(
        *[sum_amount(m).alias(m) for m in measures]
    )
    return with_total(sums, key, measures, by=by)


def realized_pl_by_month(history_rows: DataFrame) -> DataFrame:
    """Realized P&L per listed account and calendar month, with a total per
    month."""
    return roll_up(history_rows, layout.REALIZED_KEY, layout.REALIZED_MEASURES,
                   {"month": F.trunc("business_date", "month")}, ["month"])


def realized_pl_all_dates(history_rows: DataFrame) -> DataFrame:
    """Realized P&L per listed account over the whole history, with one
    total row."""
    return roll_up(history_rows, layout.REALIZED_KEY, layout.REALIZED_MEASURES, {}, [])


def currency_daily_summary(feed_files, daily_rows, account_list, list_name=DEFAULT_LIST) -> DataFrame:
    """Daily P&L per listed account, business date and currency, with a
    total per date and currency; currencies are never added together.

    Dates are left out exactly as in the daily P&L history.  Rows whose
    currency is missing are not summarised.
    """
    from ledgerline.functions.columns import clean_text

    daily = daily_pl_history(feed_files, daily_rows, account_list, list_name)
    bad_dates = daily.left_out.select("business_date").distinct()
    current = current_of_feed(feed_files, layout.DAILY)
    key = layout.DAILY_KEY
    measures = layout.DAILY_MEASURES
    r = daily_rows.select("delivery_id", key, clean_text("Currency").alias("Currency"), *measures)
    acc = checked_broadcast(listed_accounts(account_list, list_name))
    r = r.join(acc, F.col(key) == acc["account"], "left_semi").where(F.col("Currency").isNotNull())
    r = r.join(checked_broadcast(current.select("delivery_id", "business_date")), "delivery_id")
    r = r.join(bad_dates, "business_date", "left_anti")
    sums = r.groupBy("business_date", "Currency", key).agg(*[sum_amount(amount(m)).alias(m) for m in measures])
    return with_total(sums, key, measures, by=["business_date", "Currency"])


def account_day_sums(typed_realized: DataFrame) -> DataFrame:
    """The realized feed's three measures summed per business date, entity
    and account over all accounts (no allow-list, no total)."""
    key = layout.REALIZED_KEY
    return (
        typed_realized.where(F.col(key).isNotNull())
        .groupBy("business_date", "entity", key)
        .agg(*[sum_amount(m).alias(m) for m in layout.REALIZED_MEASURES])
    )


ROLLED = (("TodayRealizedPL", "MTDRealizedPL"), ("TodayCouponInterest", "MTDCouponInterest"))


def mtd_rollforward_check(mtd_history_rows: DataFrame, left_out: DataFrame) -> DataFrame:
    """Does each listed account's reported month-to-date P&L roll forward?

    Input: the account rows of ``daily_mtd_history``.  Per account and
    calendar month, the running sum of the today measure over the month's
    business dates (a date without a line counts 0) is the expected
    month-to-date figure; it is compared with the reported one.  The window
    is partitioned by account and month, so it holds at most one month of
    dates.  The first month of a history that starts mid-month has no
    complete running sum; ``month_started`` says whether the account's first
    line of the month is on the month's first business date in the history.

    Columns: business_date, AccountNumber, then per pair (today, MTD):
    the reported MTD, ``expected_<MTD>`` and ``<MTD>_gap`` (reported minus
    expected), and ``rolls_forward`` (all gaps zero).

    The figures of a date that is ``left_out`` of the history are unknown.  An
    account's first line after it has no expected figure and no verdict; from
    there on the reported month-to-date figure of that line plus the today
    figures since then is what is expected.
    """
    from pyspark.sql import Window as W

    a = mtd_history_rows.where(~F.col("is_total")).withColumn("month", F.trunc("business_date", "month"))
    firsts = a.groupBy("month").agg(F.min("business_date").alias("month_first"))
    lost = left_out.groupBy(F.trunc("business_date", "month").alias("month")).agg(F.collect_set("business_date").alias("lost"))
    a = a.join(lost, "month", "left").withColumn("lost", F.coalesce("lost", F.array().cast("array<date>")))
    a = a.withColumn("restarts", F.size(F.filter("lost", lambda d: d < F.col("business_date"))))
    w = W.partitionBy(layout.DAILY_KEY, "month", "restarts").orderBy("business_date").rowsBetween(W.unboundedPreceding, W.currentRow)
    restarted = F.col("restarts") > 0
    unknown = F.array_contains("lost", F.col("business_date")) | (restarted & (F.col("business_date") == F.min("business_date").over(w)))
    a = a.withColumn("unknown", unknown)
    cols = ["business_date", layout.DAILY_KEY]
    gaps = []
    for today, mtd in ROLLED:
        before = F.when(restarted, F.first(mtd).over(w) - F.first(today).over(w)).otherwise(0)
        a = a.withColumn(f"expected_{mtd}", F.when(~F.col("unknown"), before + F.sum(today).over(w)).cast(layout.SUM_TYPE))
        a = a.withColumn(f"{mtd}_gap", (F.col(mtd) - F.col(f"expected_{mtd}")).cast(layout.SUM_TYPE))
        cols += [mtd, f"expected_{mtd}", f"{mtd}_gap"]
        gaps.append(F.col(f"{mtd}_gap") == 0)
    a = a.withColumn("account_first", F.min("business_date").over(W.partitionBy(layout.DAILY_KEY, "month")))
    a = a.join(firsts, "month")
    return a.select(
        *cols,
        reduce(lambda x, y: x & y, gaps).alias("rolls_forward"),
        (F.col("account_first") == F.col("month_first")).alias("month_started"),
    )


def account_pl_trend(feed_files, realized_rows, account_list, list_name=DEFAULT_LIST) -> DataFrame:
    """Realized P&L per listed account and business date with its sums over
    the last 5 and 20 business dates and its rank on the day.

    A date without a row of the account adds nothing; ``dates_5`` and
    ``dates_20`` count the dates of each span that the history holds, so a sum
    over fewer dates can be told from a full one.
    """
    from pyspark.sql import Window as W

    catalog = materialize(current_catalog(feed_files), "catalog")
    s = realized_pl_history(feed_files, realized_rows, account_list, list_name, catalog=catalog)
    dates = catalog.where(F.col("feed") == layout.REALIZED).select("business_date").distinct()
    dates = dates.join(s.left_out.select("business_date", F.lit(0).alias("held")).distinct(), "business_date", "left")
    # one row per business date, however large the feeds are
    day = W.orderBy("business_date")
    dates = dates.select(
        "business_date",
        F.row_number().over(day).alias("date_no"),
        *[F.sum(F.coalesce("held", F.lit(1))).over(day.rowsBetween(1 - n, 0)).cast("int").alias(f"dates_{n}") for n in (5, 20)],
    )
    own = W.partitionBy(layout.REALIZED_KEY).orderBy("date_no")
    return s.rows.where(~F.col("is_total")).join(dates, "business_date").select(
        "business_date",
        layout.REALIZED_KEY,
        "TodayRealizedPL",
        *[F.sum("TodayRealizedPL").over(own.rangeBetween(1 - n, 0)).cast(layout.SUM_TYPE).alias(f"sum_{n}") for n in (5, 20)],
        "dates_5",
        "dates_20",
        F.rank().over(W.partitionBy("business_date").orderBy(F.desc("TodayRealizedPL"))).alias("day_rank"),
    )
