"""Table-level report functions on one stacked feed.

These take the lines of a feed (for example one business day's files of all
entities, as ``sources.csv_feeds.load_feed`` returns them, or a typed feed
table) and produce a summary: one row per listed account and a total row,
optionally per group of ``by`` columns.  Amount columns may be text (they are
parsed exactly; malformed text in a kept line is an error) or decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import layout
from ledgerline.functions.columns import amount, is_malformed
from ledgerline.operators.reconcile import reconcile
from ledgerline.operators.summary import with_total, sum_by
from ledgerline.operators.transforms import keep_accounts, order_report, prefix_columns


def _typed_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Measures as exact decimals; text is parsed and malformed text raises.
    A measure the frame lacks counts as missing (0 in sums); all of them
    missing is an error."""
    present = [m for m in measures if m in df.columns]
    if not present:
        raise ValueError(f"none of the measures {list(measures)} is present")
    cols = []
    for m in measures:
        if m not in df.columns:
            cols.append(F.lit(None).cast(layout.AMOUNT_TYPE).alias(m))
        elif isinstance(df.schema[m].dataType, T.StringType):
            bad = F.coalesce(is_malformed(m), F.lit(False))
            cols.append(
                F.when(bad, F.raise_error(F.concat(F.lit(f"malformed amount in {m}: "), F.col(m))))
                .otherwise(amount(m)).cast(layout.AMOUNT_TYPE).alias(m)
            )
        else:
            cols.append(F.col(m).cast(layout.AMOUNT_TYPE).alias(m))
    return cols


def summarize(lines: DataFrame, key: str, measures: Sequence[str], accounts=None, by: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """Keep listed accounts, sum the measures per account (exact, missing as
    0), append totals and order the rows (accounts, then the total)."""
    kept = keep_accounts(lines, key, accounts) if accounts is not None else lines
    typed = kept.select(*by, key, *_typed_measures(kept, measures))
    out = order_report(with_total(sum_by(typed, key, measures, by), key, measures, by), key, by)
    return prefix_columns(out, prefix, exclude=[*by, key, "is_total"]) if prefix else out


def realized_report(lines: DataFrame, accounts=None, by: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """Realized P&L: TodayRealizedPL, TodayCouponInterest, TodayCouponPayment per Account."""
    return summarize(lines, layout.REALIZED_KEY, layout.REALIZED_MEASURES, accounts, by, prefix)


def daily_report(lines: DataFrame, accounts=None, by: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """Daily P&L: TodayRealizedPL, TodayCouponInterest, TodayTotalPL per AccountNumber."""
    return summarize(lines, layout.DAILY_KEY, layout.DAILY_MEASURES, accounts, by, prefix)


def daily_mtd_report(lines: DataFrame, accounts=None, by: Sequence[str] = ()) -> DataFrame:
    """Today and month-to-date P&L: the eight daily measures per AccountNumber."""
    return summarize(lines, layout.DAILY_KEY, layout.DAILY_MTD_MEASURES, accounts, by)


def position_report(named_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Position summary of workbook rows named by their header (see
    ``statements.statement_rows``): the six P&L measures per Account, no
    allow-list; missing-value tokens and spreadsheet error cells are missing."""
    from ledgerline.functions.columns import is_missing

    cleaned = named_rows
    for c in [layout.STATEMENT_KEY, *[layout.output_name(m) for m in layout.STATEMENT_MEASURES]]:
        cleaned = cleaned.withColumn(c, F.when(~(is_missing(c) | F.col(c).startswith("#")), F.col(c)))
    return summarize(cleaned, layout.STATEMENT_KEY, [layout.output_name(m) for m in layout.STATEMENT_MEASURES], None, by)


def reconciliation_report(realized_lines: DataFrame, daily_lines: DataFrame, accounts=None, by: Sequence[str] = (),
                          coalesce_key: bool = True, spacer: bool = False) -> DataFrame:
    """Realized-versus-daily comparison of two stacked feeds."""
    r = summarize(realized_lines, layout.REALIZED_KEY, layout.REALIZED_MEASURES, accounts, by)
    d = summarize(daily_lines, layout.DAILY_KEY, layout.DAILY_MEASURES, accounts, by)
    out = reconcile(r, d, by=by, coalesce_key=coalesce_key, spacer=spacer)
    return order_report(out, layout.REALIZED_KEY, by)
