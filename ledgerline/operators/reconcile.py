"""Realized-versus-daily comparison of two account summaries.

The two summaries are joined full outer on the account key and the total flag
(plus any ``by`` columns), so totals pair with totals and an account found in
one book only keeps NULLs on the other side.  Differences are realized minus
daily and stay NULL when a side is absent; totals are compared as totals, so
their difference need not equal the sum of the account differences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import layout
from ledgerline.operators.transforms import insert_constant


def align(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Full outer join of two summaries on key, ``is_total`` and ``by``.

    Columns of ``right`` other than the join columns must not clash with those
    of ``left``; the result keeps both keys.
    """
    lk = f"__l_{left_key}"
    rk = f"__r_{right_key}"
    l2 = left.withColumnRenamed(left_key, lk)
    r2 = right.withColumnRenamed(right_key, rk)
    for c in ["is_total", *by]:
        r2 = r2.withColumnRenamed(c, f"__r_{c}")
    cond = [F.col(lk) == F.col(rk), F.col("is_total") == F.col("__r_is_total")]
    cond += [F.col(c) == F.col(f"__r_{c}") for c in by]
    joined = l2.join(r2, cond, "full")
    merged = [F.coalesce(F.col(c), F.col(f"__r_{c}")).alias(c) for c in [*by, "is_total"]]
    other = [
        c for c in joined.columns if c not in {lk, rk, "is_total", *by} and not c.startswith("__r_")
    ]
    return joined.select(
        *merged[:-1],
        F.col(lk).alias(left_key),
        F.col(rk).alias(right_key),
        merged[-1],
        *other,
    )


def reconcile(
    realized: DataFrame,
    daily: DataFrame,
    measures: Sequence[str] = layout.COMPARED_MEASURES,
    by: Sequence[str] = (),
    coalesce_key: bool = True,
    spacer: bool = False,
    realized_key: str = layout.REALIZED_KEY,
    daily_key: str = layout.DAILY_KEY,
) -> DataFrame:
    """Compare a realized summary with a daily summary.

    Output: ``by``, ``Account`` (the realized key, else the daily key unless
    ``coalesce_key`` is off), ``is_total``, then per measure X the columns
    ``RealizedPL_X``, ``DailyPL_X``, ``Difference_X``.  With ``spacer`` an
    empty-string column named ``spacer`` follows the first measure's block.
    """
    r = realized.select(
        *by, realized_key, "is_total", *[F.col(m).alias(f"RealizedPL_{m}") for m in measures]
    )
    d = daily.select(
        *by, daily_key, "is_total", *[F.col(m).alias(f"DailyPL_{m}") for m in measures]
    )
    if realized_key == daily_key:
        d = d.withColumnRenamed(daily_key, "__daily_key")
        daily_key = "__daily_key"
    j = align(r, d, realized_key, daily_key, by)
    key = (
        F.coalesce(F.col(realized_key), F.col(daily_key)) if coalesce_key else F.col(realized_key)
    )
    cols = [*[F.col(b) for b in by], key.alias(layout.REALIZED_KEY), F.col("is_total")]
    for m in measures:
        rc, dc = F.col(f"RealizedPL_{m}"), F.col(f"DailyPL_{m}")
        cols += [rc.alias(f"RealizedPL_{m}"), dc.alias(f"DailyPL_{m}"), (rc - dc).cast(layout.SUM_TYPE).alias(f"Difference_{m}")]
    out = j.select(*cols)
    if spacer:
        out = insert_constant(out, len(by) + 5, "spacer", "")
    return out
