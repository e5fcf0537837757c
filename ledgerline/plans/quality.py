"""Checks on what the feeds deliver, before any report is built.

Each check first reduces the row tables to one row per (feed, delivery or
date, key) with partial aggregation, then joins those small sums with the
account list or the delivery catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import layout
from ledgerline.functions.columns import amount, clean_text, feed_file_name
from ledgerline.operators.sizing import checked_broadcast
from ledgerline.sources.feeds import current_of_feed, deliveries, rows_of_current

FEED_ROWS = ((layout.REALIZED, "realized_rows"), (layout.DAILY, "daily_rows"))


def _keys_of_current(feed_files, rows_by_feed: dict, extra=("business_date",)) -> DataFrame:
    """(feed, key, extra..., lines) over current deliveries of both feeds,
    NULL keys dropped."""
    out = []
    for feed, rows in rows_by_feed.items():
        key = layout.FEED_KEY[feed]
        r = rows_of_current(rows.select("delivery_id", key), current_of_feed(feed_files, feed), extra=extra)
        out.append(
            r.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key"), *extra)
            .agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("feed", F.lit(feed))
        )
    return out[0].unionByName(out[1])


def near_miss_accounts(feed_files, realized_rows, daily_rows, account_list) -> DataFrame:
    """Feed keys that match no listed account exactly but match one once
    surrounding white space is removed and letter case ignored."""
    keys = _keys_of_current(feed_files, {layout.REALIZED: realized_rows, layout.DAILY: daily_rows}, extra=())
    keys = keys.groupBy("feed", "key").agg(F.sum("lines").alias("lines"))
    listed = account_list.select("account").distinct()
    exact = keys.join(checked_broadcast(listed), keys["key"] == listed["account"], "left_anti")
    norm = F.lower(F.regexp_replace(F.col("key"), r"^\s+|\s+$", ""))
    cand = exact.withColumn("norm", norm)
    lk = checked_broadcast(listed.select("account", F.lower("account").alias("norm")))
    j = cand.join(lk, "norm")
    return j.groupBy("feed", F.col("key").alias("raw_key")).agg(
        F.min("account").alias("account"), F.first("lines").alias("lines")
    )


def listed_account_activity(feed_files, realized_rows, daily_rows, account_list) -> DataFrame:
    """Per distinct list entry: matching lines in each feed and the span of
    business dates on which the account appears."""
    entries = account_list.select("list_name", "account").distinct()
    listed = entries.select("account").distinct()
    keys = _keys_of_current(feed_files, {layout.REALIZED: realized_rows, layout.DAILY: daily_rows})
    keys = keys.join(checked_broadcast(listed), keys["key"] == listed["account"], "left_semi")
    per = keys.groupBy(F.col("key").alias("account")).agg(
        F.sum(F.when(F.col("feed") == layout.REALIZED, F.col("lines"))).alias("realized_lines"),
        F.sum(F.when(F.col("feed") == layout.DAILY, F.col("lines"))).alias("daily_lines"),
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
    )
    z = F.lit(0).cast("bigint")
    return entries.join(per, "account", "left").select(
        "list_name", "account",
        F.coalesce("realized_lines", z).alias("realized_lines"),
        F.coalesce("daily_lines", z).alias("daily_lines"),
        "first_date", "last_date",
    )


def silent_listed_accounts(feed_files, realized_rows, daily_rows, account_list) -> DataFrame:
    """Per feed and business date of its current deliveries, the list
    entries whose account has no line at all that day.

    The list entries are one bounded array (a scalar subquery over the
    allow-list) spread over the feed dates, then the present keys are removed
    with an anti join.
    """
    entries = account_list.select("list_name", "account").distinct()
    entry_set = entries.select(F.collect_list(F.struct("list_name", "account")).alias("e")).scalar()
    dates = []
    for feed in layout.FEEDS:
        dates.append(current_of_feed(feed_files, feed).select(F.lit(feed).alias("feed"), "business_date").distinct())
    grid = dates[0].unionByName(dates[1]).select("feed", "business_date", F.explode(entry_set).alias("x"))
    grid = grid.select("feed", "business_date", "x.list_name", "x.account")
    listed = entries.select("account").distinct()
    keys = _keys_of_current(feed_files, {layout.REALIZED: realized_rows, layout.DAILY: daily_rows})
    present = keys.join(checked_broadcast(listed), keys["key"] == listed["account"], "left_semi").select(
        "feed", "business_date", F.col("key").alias("account")
    )
    return grid.join(present, ["feed", "business_date", "account"], "left_anti").select(
        "feed", "business_date", "list_name", "account"
    )


def missing_feed_files(feed_files: DataFrame) -> DataFrame:
    """Expected files that never arrived: every entity (of any well-formed
    path) and feed for every business date on which any file exists."""
    d = deliveries(feed_files).where(F.col("feed").isNotNull())
    entity_set = d.select(F.collect_set("entity").alias("e")).scalar()
    days = d.select("business_date").distinct()
    grid = days.select(
        F.explode(entity_set).alias("entity"), "business_date"
    ).select("entity", F.explode(F.array(*[F.lit(f) for f in layout.FEEDS])).alias("feed"), "business_date")
    have = d.select("entity", "feed", "business_date").distinct()
    miss = grid.join(have, ["entity", "feed", "business_date"], "left_anti")
    return miss.select("entity", "feed", "business_date",
                       feed_file_name("entity", "feed", "business_date").alias("file_name"))


def resend_restatements(feed_files, realized_rows, daily_rows) -> DataFrame:
    """For paths delivered more than once: per key, how realized P&L and
    coupon interest changed between the first and the current delivery."""
    ranked = feed_files.groupBy("path").agg(
        F.min(F.struct("received_at", "delivery_id")).alias("first"),
        F.max(F.struct("received_at", "delivery_id")).alias("last"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 1)
    sides = ranked.select(
        "path", F.col("first.delivery_id").alias("first_id"), F.col("last.delivery_id").alias("last_id")
    )
    ids = sides.select(F.col("first_id").alias("delivery_id"), "path", F.lit("first").alias("side")).unionByName(
        sides.select(F.col("last_id").alias("delivery_id"), "path", F.lit("current").alias("side"))
    )
    ids = checked_broadcast(ids)
    out = []
    for feed, rows in ((layout.REALIZED, realized_rows), (layout.DAILY, daily_rows)):
        key = layout.FEED_KEY[feed]
        r = rows.select("delivery_id", clean_text(key).alias("account"),
                        amount("TodayRealizedPL").alias("rp"), amount("TodayCouponInterest").alias("ci"))
        r = r.join(ids, "delivery_id").where(F.col("account").isNotNull())
        s = r.groupBy("path", "side", "account").agg(
            F.coalesce(F.sum("rp"), F.lit(0)).cast(layout.SUM_TYPE).alias("rp"),
            F.coalesce(F.sum("ci"), F.lit(0)).cast(layout.SUM_TYPE).alias("ci"),
        )
        f = s.where(F.col("side") == "first").select("path", "account", F.col("rp").alias("first_realized"), F.col("ci").alias("first_coupon"))
        c = s.where(F.col("side") == "current").select("path", "account", F.col("rp").alias("current_realized"), F.col("ci").alias("current_coupon"))
        j = f.join(c, ["path", "account"], "full")
        changed = (
            F.col("first_realized").isNull() | F.col("current_realized").isNull()
            | (F.col("first_realized") != F.col("current_realized"))
            | (F.col("first_coupon") != F.col("current_coupon"))
        )
        out.append(
            j.where(changed).select(
                "path", F.lit(feed).alias("feed"), "account",
                "first_realized", "current_realized", "first_coupon", "current_coupon",
            )
        )
    return out[0].unionByName(out[1])


def delivery_lateness_by_entity(feed_files: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long after the business day's close files land, per entity and feed.

    A file's lateness is the hours from the end of its business date
    (midnight UTC after it) to its first delivery.  Per entity and feed:
    files, files delivered more than once, the median and 95th percentile of
    lateness (``percentile_approx``: a bounded-memory sketch merged across
    tasks, so an entity with most of the files never gathers its values in
    one place) and the exact maximum, and the first and last business dates.
    """
    d = deliveries(feed_files).where(F.col("feed").isNotNull())
    files = d.groupBy("path", "entity", "feed", "business_date").agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("n")
    )
    # midnight UTC after the business date, in epoch seconds (independent of
    # the session time zone)
    close = F.unix_date(F.date_add("business_date", 1)).cast("double") * 86400.0
    hours = (F.col("first_received_at").cast("double") - close) / 3600.0
    return (
        files.withColumn("hours", hours)
        .groupBy("entity", "feed")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count(F.when(F.col("n") > 1, 1)).alias("redelivered_files"),
            F.percentile_approx("hours", 0.5, accuracy).alias("median_hours_late"),
            F.percentile_approx("hours", 0.95, accuracy).alias("p95_hours_late"),
            F.max("hours").alias("max_hours_late"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
    )


def account_coverage_by_desk(feed_files, realized_rows, daily_rows, account_list) -> DataFrame:
    """Per list and desk of the account list: distinct listed accounts, how
    many have lines in the realized feed, in the daily feed, in neither, and
    the lines of each feed (current deliveries, exact key match).  An account
    listed under two desks counts under each; a NULL desk is its own group."""
    entries = account_list.select("list_name", "desk", "account").distinct()
    activity = listed_account_activity(feed_files, realized_rows, daily_rows, account_list).select(
        "account", "realized_lines", "daily_lines"
    ).dropDuplicates(["account"])
    j = entries.join(activity, "account", "left")
    z = F.lit(0).cast("bigint")
    r = F.coalesce("realized_lines", z)
    d = F.coalesce("daily_lines", z)
    return j.groupBy("list_name", "desk").agg(
        F.countDistinct("account").alias("accounts"),
        F.countDistinct(F.when(r > 0, F.col("account"))).alias("in_realized"),
        F.countDistinct(F.when(d > 0, F.col("account"))).alias("in_daily"),
        F.countDistinct(F.when((r == 0) & (d == 0), F.col("account"))).alias("in_neither"),
        F.sum(r).alias("realized_lines"),
        F.sum(d).alias("daily_lines"),
    )
