"""Per-account sums with a labelled total row.

A summary holds one row per account (``is_total`` false) and a ``Total`` row
(``is_total`` true) per group of ``by`` columns.  The flag, not the label,
marks the total, so a real account named ``Total`` stays an account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import layout
from ledgerline.functions.columns import sum_amount
from ledgerline.operators.transforms import drop_columns, keep_accounts


def sum_by(df: DataFrame, key: str, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Exact sum of each measure per (by, key); NULL keys are dropped, NULLs
    are skipped and an all-NULL group sums to 0."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(*[sum_amount(m).alias(m) for m in measures])
    )


def grand_total(summary: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Column sums of a summary per group of ``by`` (one row when ``by`` is
    empty, zeros when the summary is empty)."""
    aggs = [sum_amount(m).alias(m) for m in measures]
    if by:
        return summary.groupBy(*by).agg(*aggs)
    return summary.agg(*aggs)


def with_total(
    summary: DataFrame,
    key: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    domain: DataFrame | None = None,
    label: str = layout.TOTAL_LABEL,
) -> DataFrame:
    """Append a total row per group of ``by`` to an account summary.

    ``domain`` lists the groups that must get a total even without account
    rows (their total is zero); without it every group of the summary gets
    one, and with no ``by`` a single total is always produced.
    """
    by = list(by)
    totals = grand_total(summary, measures, by)
    if by and domain is not None:
        groups = domain.select(*by).distinct()
        totals = groups.join(totals, by, "left").select(
            *by, *[F.coalesce(F.col(m), F.lit(0)).cast(layout.SUM_TYPE).alias(m) for m in measures]
        )
    rows = summary.select(*by, key, F.lit(False).alias("is_total"), *measures)
    totals = totals.select(*by, F.lit(label).alias(key), F.lit(True).alias("is_total"), *measures)
    return rows.unionByName(totals)


def account_summary(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    accounts=None,
    drop: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep listed accounts, sum the measures per account and append totals."""
    if drop:
        df = drop_columns(df, drop)
    if accounts is not None:
        df = keep_accounts(df, key, accounts)
    return with_total(sum_by(df, key, measures, by), key, measures, by)
