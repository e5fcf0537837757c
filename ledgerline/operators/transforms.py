"""Row and column operators of the report jobs.

Dropping columns, keeping listed accounts, renaming with a prefix, inserting a
constant column, stacking frames by name and the final report order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.sizing import checked_broadcast


def drop_columns(df: DataFrame, columns: Iterable[str], strict: bool = False) -> DataFrame:
    """Remove the named columns, matched exactly (case-sensitive).

    Absent names are ignored, unless ``strict`` is set: then an absent name is
    an error, which makes the drop a layout check as well.
    """
    columns = list(columns)
    if strict:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"columns not found: {missing}")
    gone = set(columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])


def keep_accounts(df: DataFrame, key: str, accounts) -> DataFrame:
    """Rows whose ``key`` equals a listed account exactly (case and blanks
    count; NULL keys never match).

    ``accounts`` is a list of ids or a one-column DataFrame of ids; repeated
    ids do not duplicate rows (semi join).
    """
    if isinstance(accounts, DataFrame):
        ids = accounts.select(F.col(accounts.columns[0]).alias("__account")).distinct()
        ids = checked_broadcast(ids)
        return df.join(ids, F.col(key) == ids["__account"], "left_semi")
    return df.where(F.col(key).isin(list(accounts)))


def prefix_columns(df: DataFrame, prefix: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Prefix every column name except those in ``exclude``."""
    keep = set(exclude)
    return df.toDF(*[c if c in keep else prefix + c for c in df.columns])


def insert_constant(df: DataFrame, index: int, name: str, value) -> DataFrame:
    """Insert a constant column at position ``index``."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(*cols[:index], F.lit(value).alias(name), *cols[index:])


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all by column name; a column missing on one side is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def order_report(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Report order: grouping columns, then account rows before the total,
    then the account key ascending."""
    return df.orderBy(*by, "is_total", key)
