"""Daily P&L in US dollars, and the value at risk that it implies.

The lines are summed per business date, account and currency first; rates meet
those few sums and never the lines.  Sums and products are exact decimals, and an
amount is rounded once, after all currencies have been added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import layout
from ledgerline.functions.columns import amount
from ledgerline.operators.sizing import checked_broadcast
from ledgerline.operators.summary import with_total
from ledgerline.plans.history import DEFAULT_LIST, Summary, bad_line, dates_left_out, listed_accounts
from ledgerline.sources.feeds import current_of_feed
from ledgerline.storage import materialize

#: A sum of one currency and a rate: together they fill the 38 digits of a decimal, so that products are exact.
LOCAL_TYPE = "decimal(22,6)"
RATE_TYPE = "decimal(15,8)"
#: Business dates that a value at risk looks back on, and the share of them that may be worse.
LOOKBACK = 250
TAIL = 20


def rates_on(needed: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """``needed`` (business_date, Currency) with ``rate``: US dollars for one unit on that date or the latest before it that has a usable rate.

    US dollars have the rate 1; a currency without an earlier rate has none.  A usable rate is plain amount text above 0."""
    text = F.col("usd_rate")
    rate = F.when(text.rlike(layout.PLAIN_AMOUNT_PATTERN), text.cast(RATE_TYPE))
    known = fx_rates.select(F.col("rate_date").alias("business_date"), F.col("currency").alias("Currency"), rate.alias("rate")).where("rate > 0")
    asked = needed.distinct().withColumn("asked", F.lit(True))
    # a currency has one row per date at most, so its window stays small
    so_far = Window.partitionBy("Currency").orderBy("business_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("rate", F.last("rate", ignorenulls=True).over(so_far))
    usd = F.when(F.col("Currency") == "USD", F.lit(1).cast(RATE_TYPE))
    return both.where("asked").select("business_date", "Currency", F.coalesce(usd, "rate").alias("rate"))


def daily_pl_in_dollars(feed_files: DataFrame, daily_rows: DataFrame, account_list: DataFrame, fx_rates: DataFrame, list_name: str = DEFAULT_LIST) -> Summary:
    """Daily P&L per listed account and business date in US dollars, with a total per date.

    ``unconverted_lines`` counts the lines whose currency has no rate; they are not in the sums.  Dates are left out as in the daily P&L history."""
    key, measures = layout.DAILY_KEY, layout.DAILY_MEASURES
    current = materialize(current_of_feed(feed_files, layout.DAILY).select("delivery_id", "business_date", "header"), "catalog")
    listed = checked_broadcast(listed_accounts(account_list, list_name).withColumnRenamed("account", key))
    sums = materialize(
        daily_rows.select("delivery_id", key, "Currency", *measures)
        .join(listed, key, "left_semi")
        .join(checked_broadcast(current.select("delivery_id", "business_date")), "delivery_id")
        .groupBy("business_date", key, "Currency")
        .agg(
            *[F.coalesce(F.sum(amount(m)), F.lit(0)).cast(LOCAL_TYPE).alias(m) for m in measures],
            F.count(F.when(bad_line(measures), 1)).alias("bad_lines"),
            F.count("*").alias("lines"),
        ),
        "currency-sums",
    )
    left_out = materialize(dates_left_out(current, sums, measures), "left-out")
    held = lambda df: df.join(left_out, "business_date", "left_anti")
    rates = rates_on(sums.where(F.col("Currency").isNotNull()).select("business_date", "Currency"), fx_rates)
    accounts = (
        held(sums).join(rates, ["business_date", "Currency"], "left")
        .groupBy("business_date", key)
        .agg(
            *[F.round(F.coalesce(F.sum(F.col(m) * F.col("rate")), F.lit(0)), 6).cast(layout.SUM_TYPE).alias(m) for m in measures],
            F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("lines"))), F.lit(0)).alias("unconverted_lines"),
        )
    )
    rows = with_total(accounts, key, [*measures, "unconverted_lines"], by=["business_date"], domain=held(current.select("business_date").distinct()))
    return Summary(rows.withColumn("unconverted_lines", F.col("unconverted_lines").cast("bigint")), left_out)


def value_at_risk_backtest(dollars: DataFrame, lookback: int = LOOKBACK, tail: int = TAIL) -> DataFrame:
    """One-day value at risk of each account, from its total P&L on the dates before, held against the day's result.

    ``dollars`` holds the rows of ``daily_pl_in_dollars``.  Of the ``lookback`` latest earlier dates (or as many as there are), one in ``tail`` may be worse than the value at risk; an account had no P&L on a date without a row.  ``breaches`` counts the dates so far whose loss exceeded it."""
    key, pl = layout.DAILY_KEY, F.col("TodayTotalPL")
    # one row per business date
    dates = dollars.select("business_date").distinct().withColumn("place", F.row_number().over(Window.orderBy("business_date")) - 1)
    account = Window.partitionBy("is_total", key).orderBy("place")
    count = F.least("place", F.lit(lookback))
    zeros = F.array_repeat(F.lit(0).cast(layout.SUM_TYPE), count - F.size("before"))
    worst = F.element_at(F.array_sort(F.concat("before", zeros)), F.ceil(count / tail).cast("int"))
    return (
        dollars.join(checked_broadcast(dates), "business_date")
        .withColumn("before", F.collect_list(pl).over(account.rangeBetween(-lookback, -1)))
        .where("place > 0")
        .withColumn("value_at_risk", (-F.least(worst, F.lit(0))).cast(layout.SUM_TYPE))
        .withColumn("breach", pl < -F.col("value_at_risk"))
        .select(
            "business_date", key, "is_total", "TodayTotalPL", count.cast("int").alias("lookback_dates"), "value_at_risk", "breach",
            F.count_if("breach").over(account.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("breaches"),
        )
    )
