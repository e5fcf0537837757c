"""Sums per delivery and account, kept and brought up to date.

The lines of a delivery never change: a correction comes as a new delivery.  So
each delivery's lines are summed once, into a stored table that is far smaller than
the lines, and a later run reads only the lines of deliveries that are new.  All
histories, the versions of the books and the monthly closes come from these sums.

The table keeps all accounts, so a change of the allow-list needs no lines either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import layout
from ledgerline.functions.columns import amount, is_malformed, is_missing, sum_amount
from ledgerline.operators.sizing import checked_broadcast
from ledgerline.operators.summary import with_total
from ledgerline.sources.feeds import deliveries
from ledgerline.storage import PartTable, materialize

MEASURES = {
    layout.REALIZED: tuple(layout.REALIZED_MEASURES),
    layout.DAILY: tuple(dict.fromkeys((*layout.DAILY_MEASURES, *layout.DAILY_MTD_MEASURES))),
}
#: New deliveries whose ids are pushed down into the scan of the lines, at most.
PUSHED_IDS = 5_000
#: What tells one delivery from another; if a stored one differs, the table is of other input.
IDENTITY = ("delivery_id", "path", "received_at")


def malformed_count(measure: str) -> str:
    """Name of the column that counts the lines with malformed text in ``measure``."""
    return f"malformed_{measure}"


def sums_of_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Exact sums and numbers of malformed cells per delivery and account of ``feed``."""
    return lines.where(F.col(layout.FEED_KEY[feed]).isNotNull()).groupBy("delivery_id", layout.FEED_KEY[feed]).agg(
        *[sum_amount(amount(m)).alias(m) for m in MEASURES[feed]],
        *[F.count(F.when(is_malformed(m), 1)).alias(malformed_count(m)) for m in MEASURES[feed]],
    )


def sums_schema(feed: str) -> T.StructType:
    """Columns of the stored sums of ``feed``."""
    kinds = {"delivery_id": "bigint", "path": "string", "received_at": "timestamp", "business_date": "date", layout.FEED_KEY[feed]: "string"}
    kinds |= {m: layout.SUM_TYPE for m in MEASURES[feed]} | {malformed_count(m): "bigint" for m in MEASURES[feed]}
    return T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def month_name(day) -> str:
    """The part of the stored sums that holds a date."""
    return f"{day:%Y-%m}"


def delivery_sums(table: PartTable, feed_files: DataFrame, lines: DataFrame, feed: str) -> DataFrame:
    """The sums of all deliveries of ``feed``, after adding those that ``table`` lacks.

    The result has ``delivery_id``, ``path``, ``received_at``, ``business_date``, the account, its sums and malformed counts.  The table has a part per month, so new deliveries rewrite the sums of their months alone, and a reader of few dates reads few parts.  A delivery without a line for any account is looked up again each time."""
    schema = sums_schema(feed)
    known = deliveries(feed_files).where((F.col("feed") == feed) & F.col("business_date").isNotNull()).select(*IDENTITY, "business_date")
    held = table.read(schema).select(*IDENTITY).distinct()
    if not held.join(known, list(IDENTITY), "left_anti").isEmpty():
        table.switch({}, table.newest())
        held = held.limit(0)
    new = materialize(known.join(held, "delivery_id", "left_anti"), "new-deliveries")
    ids = [r[0] for r in new.select("delivery_id").limit(PUSHED_IDS + 1).collect()]
    if ids:
        own = lines.where(F.col("delivery_id").isin(ids)) if len(ids) <= PUSHED_IDS else lines
        # summed before the join: a hot account is one row per delivery by then
        added = sums_of_lines(own, feed).join(checked_broadcast(new), "delivery_id")
        added = materialize(added.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]), "new-sums")
        months = sorted(r[0] for r in added.select(F.date_format("business_date", "yyyy-MM")).distinct().collect())
        if months:
            both = table.read(schema, months).unionByName(added)
            table.put_by(both.withColumn("month", F.date_format("business_date", "yyyy-MM")), "month", months)
    return table.read(schema)


def book_versions(feed_files: DataFrame, sums: dict[str, DataFrame]) -> DataFrame:
    """What each feed file said about each account, and from when to when.

    Successive deliveries of a path with the same two sums for an account are one version; a delivery without the account ends it.  ``valid_to`` is null while a version holds.  The windows hold one path's deliveries each."""
    files = deliveries(feed_files).where(F.col("feed").isNotNull()).groupBy("path", "feed", "received_at").agg(F.max("delivery_id").alias("delivery_id"))
    order = Window.partitionBy("path").orderBy("received_at")
    files = materialize(files.select("delivery_id", "feed", F.row_number().over(order).alias("turn"), F.lead("received_at").over(order).alias("next")), "turns")
    compared = layout.COMPARED_MEASURES
    rows = [s.select("delivery_id", "path", "received_at", F.col(layout.FEED_KEY[feed]).alias("account"), *compared) for feed, s in sums.items()]
    rows = rows[0].unionByName(rows[1]).where(~is_missing("account")).join(checked_broadcast(files), "delivery_id")
    own = Window.partitionBy("path", "account").orderBy("turn")
    same = (F.lag("turn").over(own) == F.col("turn") - 1)
    for m in compared:
        same = same & (F.lag(m).over(own) == F.col(m))
    rows = rows.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(own))
    return rows.groupBy("path", "feed", "account", "version", *compared).agg(
        F.min("received_at").alias("valid_from"), F.max_by("next", "turn").alias("valid_to")
    ).select("path", "feed", "account", "valid_from", "valid_to", *compared)


def month_end_close(feed_files: DataFrame, sums: DataFrame, accounts: DataFrame, closing_day: int = 6) -> tuple[DataFrame, DataFrame]:
    """Realized P&L per listed account (one column) and month as known when the month closed, and what came later.

    A month closes at the start of day ``closing_day`` of the next one.  Each delivery counts in its own month if it is the path's latest at that close.  One that is first known at a later close, or no longer, is an adjustment of the month that then closes.  So a delivery adds one row when it comes to count and one when it ceases to, however many months there are.  Also returns the malformed amounts that counted as 0."""
    measures = layout.REALIZED_MEASURES
    closing = lambda at: F.trunc(F.date_sub(F.to_date(at), closing_day - 1), "month")  # the first month that closes after ``at``
    files = deliveries(feed_files).where((F.col("feed") == layout.REALIZED) & F.col("business_date").isNotNull())
    order = Window.partitionBy("path").orderBy("received_at", "delivery_id")
    files = files.select("delivery_id", F.trunc("business_date", "month").alias("own"), closing("received_at").alias("known"), closing(F.lead("received_at").over(order)).alias("gone"))
    files = files.withColumn("enters", F.greatest("own", "known"))
    files = materialize(files, "closes")
    span = files.agg(F.min("own").alias("first"), F.max("own").alias("last"))
    listed = checked_broadcast(accounts.toDF("Account").distinct())
    rows = sums.join(listed, "Account", "left_semi")
    malformed = rows.select("delivery_id", "Account", F.explode(F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(malformed_count(m)).alias("lines")) for m in measures])).alias("x"))
    counted = rows.join(checked_broadcast(files.where("gone is null or gone > enters")), "delivery_id")
    moves = F.array(F.struct(F.col("enters").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("gone").alias("month"), F.lit(-1).alias("sign")))
    moves = counted.select("Account", "own", *measures, F.explode(moves).alias("m")).select("*", "m.*")
    columns = [c for m in measures for c in (m, f"Adjustment_{m}")]
    booked = moves.groupBy("month", "Account").agg(
        *[sum_amount(F.when((F.col("month") == F.col("own")) == own, F.col(m) * F.col("sign"))).alias(name) for m in measures for name, own in ((m, True), (f"Adjustment_{m}", False))]
    )
    # one row per listed account and month
    months = span.where("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    grid = accounts.toDF("Account").distinct().withColumn("month", F.explode(months.agg(F.collect_list("month")).scalar()))
    filled = grid.join(booked, ["month", "Account"], "left").select("month", "Account", *[F.coalesce(c, F.lit(0)).cast(layout.SUM_TYPE).alias(c) for c in columns])
    return with_total(filled, "Account", columns, by=["month"], domain=months), malformed.select("delivery_id", "Account", "x.*").where("lines > 0")


def measured(sums: DataFrame, measures: Sequence[str], check: Sequence[str]) -> DataFrame:
    """``sums`` with ``bad_lines``, the malformed cells in the measures of ``check``, as the histories ask for."""
    bad = sum((F.col(malformed_count(m)) for m in check), F.lit(0))
    return sums.select("delivery_id", *[c for c in layout.FEED_KEY.values() if c in sums.columns], *measures, bad.alias("bad_lines"))
