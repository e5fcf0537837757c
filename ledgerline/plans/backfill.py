"""Restartable backfill of the reconciliation history.

The lines of both feeds are summed per delivery and account first, into tables
with a part per month (``ledger.delivery_sums``); no batch of dates reads a line
again.  Each batch then writes its dates and switches them into the table together,
so a date is there whole or not at all, and the table itself says which dates are
complete.  Each batch takes twice the dates of the one before: what a batch costs
besides its dates is paid few times however long the history is, and a stop loses
about half of a run's work at most.  A run that stops anywhere leaves the table as the
last batch made it; the next run goes on from there, and a finished backfill has
nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import layout
from ledgerline.plans import history, ledger
from ledgerline.sources.feeds import current_deliveries, deliveries
from ledgerline.storage import PartTable

def history_schema() -> T.StructType:
    """Columns of the backfilled table."""
    fields = {"business_date": T.DateType(), "Account": T.StringType(), "is_total": T.BooleanType()}
    fields |= {f"{side}_{m}": T.DecimalType(38, 6) for m in layout.COMPARED_MEASURES for side in (*layout.FEEDS, "Difference")}
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def candidate_dates(feed_files: DataFrame) -> DataFrame:
    """Business dates with current deliveries in both feeds."""
    cur = current_deliveries(feed_files).where(F.col("business_date").isNotNull())
    r = cur.where(F.col("feed") == layout.REALIZED).select("business_date").distinct()
    d = cur.where(F.col("feed") == layout.DAILY).select("business_date").distinct()
    return r.join(d, "business_date")


def backfill_reconciliation(
    feed_files: DataFrame,
    realized_rows: DataFrame,
    daily_rows: DataFrame,
    account_list: DataFrame,
    table: str,
    dates_per_batch: int = 10,
    max_batches: int | None = None,
) -> int:
    """Write the reconciliation history into the stored table ``<table>/data``
    for every candidate date that it lacks; returns the number of batches
    written.  The first batch of a call has ``dates_per_batch`` dates, each further
    one twice as many as the last.  ``max_batches`` bounds the work of one call (the
    rest is left for the next call)."""
    spark = feed_files.sparkSession
    stored = PartTable(spark, f"{table}/data")
    done = stored.parts()
    # the open dates are few (one per business day) and drive the loop
    days = sorted(r[0] for r in candidate_dates(feed_files).collect() if r[0].isoformat() not in done)
    batches: list[list] = []
    while days and len(batches) != max_batches:
        size = dates_per_batch << len(batches)
        batches.append(days[:size])
        days = days[size:]
    sums = {feed: PartTable(spark, f"{table}/sums-{feed}") for feed in layout.FEEDS}
    if batches:
        for feed, rows in ((layout.REALIZED, realized_rows), (layout.DAILY, daily_rows)):
            ledger.delivery_sums(sums[feed], feed_files, rows, feed)
    d = deliveries(feed_files)
    for chunk in batches:
        scope = d.where(F.col("business_date").isin(chunk)).select(*feed_files.columns)
        months = sorted({ledger.month_name(day) for day in chunk})
        realized, daily = (sums[feed].read(ledger.sums_schema(feed), months).where(F.col("business_date").isin(chunk)) for feed in layout.FEEDS)
        s = history.reconciliation_history(scope, realized, daily, account_list, summed=True)
        stored.put_by(s.rows.select(*history_schema().names), "business_date", [day.isoformat() for day in chunk])
    return len(batches)


def backfilled(spark, table: str) -> DataFrame:
    """The backfilled history rows."""
    return PartTable(spark, f"{table}/data").read(history_schema())
