"""P&L by security: where the books differ, and coupons that were never paid.

Each feed is read once, cut to listed accounts and summed per business date,
entity, account and security; everything else works on those sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import layout
from ledgerline.functions.columns import amount, clean_text, sum_amount
from ledgerline.operators.sizing import checked_broadcast
from ledgerline.plans.history import DEFAULT_LIST, Summary, bad_line, current_catalog, dates_left_out, listed_accounts
from ledgerline.storage import materialize

SECURITY = "CUSIP"


def security_sums(rows: DataFrame, feed: str, measures: Sequence[str], catalog: DataFrame, account_list: DataFrame, list_name: str) -> DataFrame:
    """Exact sums per business_date, entity, Account and CUSIP (NULL where it is missing), with ``bad_lines`` and,
    per measure, ``<measure>_lines``: how many lines hold an amount other than 0."""
    key = layout.FEED_KEY[feed]
    accounts = checked_broadcast(listed_accounts(account_list, list_name).withColumnRenamed("account", "listed"))
    current = checked_broadcast(catalog.where(F.col("feed") == feed).select("delivery_id", "business_date", "entity"))
    kept = rows.select("delivery_id", key, SECURITY, *measures).join(accounts, F.col(key) == accounts["listed"], "left_semi")
    sums = kept.join(current, "delivery_id").groupBy("business_date", "entity", F.col(key).alias("Account"), clean_text(SECURITY).alias(SECURITY)).agg(
        *[sum_amount(amount(m)).alias(m) for m in measures],
        *[F.count(F.when(amount(m) != 0, 1)).alias(f"{m}_lines") for m in measures],
        F.count(F.when(bad_line(measures), 1)).alias("bad_lines"),
    )
    return materialize(sums, "security-sums")


def security_breaks(feed_files, realized_rows, daily_rows, account_list, list_name=DEFAULT_LIST) -> Summary:
    """Securities on which the realized and daily books of an entity differ.

    Errors that cancel out within an account show here although the account's
    totals agree.  ``left_out`` lists each date and entity that cannot be
    compared: a feed has no file, a header lacks a needed column, or a listed
    account's amount is malformed.
    """
    measures = layout.COMPARED_MEASURES
    catalog = materialize(current_catalog(feed_files), "catalog")
    books = {
        feed: security_sums(rows, feed, measures, catalog, account_list, list_name)
        for feed, rows in ((layout.REALIZED, realized_rows), (layout.DAILY, daily_rows))
    }
    place = ["business_date", "entity"]
    key = F.when(F.col("feed") == layout.REALIZED, layout.REALIZED_KEY).otherwise(layout.DAILY_KEY)
    whole = F.array_contains("header", key)
    for column in (SECURITY, *measures):
        whole = whole & F.array_contains("header", column)
    files = catalog.groupBy(*place).agg(F.count_distinct("feed").alias("feeds"), F.min(F.coalesce(whole, F.lit(False))).alias("whole"))
    malformed = books[layout.REALIZED].unionByName(books[layout.DAILY]).where("bad_lines > 0").select(*place).distinct()
    left_out = materialize(
        files.where(F.col("feeds") < len(layout.FEEDS)).select(*place, F.lit("missing_file").alias("reason"))
        .unionByName(files.where(~F.col("whole")).select(*place, F.lit("missing_column").alias("reason")))
        .unionByName(malformed.select(*place, F.lit("malformed_amount").alias("reason"))),
        "left-out",
    )
    sides = [
        books[feed].select(*place, "Account", SECURITY, *[(F.col(m) if feed == side else F.lit(0).cast(layout.SUM_TYPE)).alias(f"{side}_{m}") for m in measures for side in layout.FEEDS])
        for feed in layout.FEEDS
    ]
    columns = [f"{side}_{m}" for m in measures for side in layout.FEEDS]
    both = sides[0].unionByName(sides[1]).groupBy(*place, "Account", SECURITY).agg(*[sum_amount(c).alias(c) for c in columns])
    shown = []
    for m in measures:
        pair = [F.col(f"{side}_{m}") for side in layout.FEEDS]
        shown += [*pair, (pair[0] - pair[1]).cast(layout.SUM_TYPE).alias(f"Difference_{m}")]
    differs = " or ".join(f"Difference_{m} <> 0" for m in measures)
    out = both.join(left_out.select(*place).distinct(), place, "left_anti").select(*place, "Account", SECURITY, *shown).where(differs)
    return Summary(out, left_out)


def coupon_cash_vs_accrual(feed_files, realized_rows, account_list, list_name=DEFAULT_LIST) -> DataFrame:
    """Coupon interest accrued against coupons paid per listed account and month.

    A security's accrual of a month is unpaid when no payment on it follows, in
    that month or later.  Dates are left out as in the realized P&L history;
    lines without a security count in the sums only.
    """
    from pyspark.sql import Window as W

    accrual, payment = "TodayCouponInterest", "TodayCouponPayment"
    catalog = materialize(current_catalog(feed_files), "catalog")
    sums = security_sums(realized_rows, layout.REALIZED, layout.REALIZED_MEASURES, catalog, account_list, list_name)
    left_out = dates_left_out(catalog.where(F.col("feed") == layout.REALIZED), sums, layout.REALIZED_MEASURES)
    month = F.trunc("business_date", "month").alias("month")
    coupons = sums.join(left_out.select("business_date").distinct(), "business_date", "left_anti").groupBy(month, "Account", SECURITY).agg(
        sum_amount(accrual).alias("accrued"), sum_amount(payment).alias("paid"), F.sum(f"{payment}_lines").alias("payments")
    )
    # one row per month and security of an account
    last_paid = F.max(F.when(F.col("payments") > 0, F.col("month"))).over(W.partitionBy("Account", SECURITY))
    coupons = coupons.withColumn("last_paid", last_paid)
    unpaid = F.col(SECURITY).isNotNull() & (F.col("accrued") > 0) & (F.col("last_paid").isNull() | (F.col("last_paid") < F.col("month")))
    return coupons.groupBy("month", "Account").agg(
        sum_amount("accrued").alias("accrued"),
        sum_amount("paid").alias("paid"),
        (sum_amount("accrued") - sum_amount("paid")).cast(layout.SUM_TYPE).alias("difference"),
        F.count(F.when(unpaid, 1)).alias("unpaid_coupons"),
        sum_amount(F.when(unpaid, F.col("accrued"))).alias("unpaid_accrued"),
    )
