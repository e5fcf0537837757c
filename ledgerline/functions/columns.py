"""Column expressions used by every job.

All of these are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import layout


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the cell is NULL or one of the missing-value tokens."""
    c = col_of(c)
    return c.isNull() | c.isin(*layout.MISSING_TOKENS)


def clean_text(c: str | Column) -> Column:
    """NULL for NULL or a missing-value token, else the text exactly as read."""
    c = col_of(c)
    return F.when(~is_missing(c), c)


def is_plain_amount(c: str | Column) -> Column:
    """True when the cell is plain amount text (sign, digits, point, digits)."""
    return col_of(c).rlike(layout.PLAIN_AMOUNT_PATTERN)


def is_malformed(c: str | Column) -> Column:
    """True for a cell that is neither missing nor plain amount text."""
    c = col_of(c)
    return ~is_missing(c) & ~is_plain_amount(c)


def amount(c: str | Column, dtype: str = layout.AMOUNT_TYPE) -> Column:
    """Exact decimal of plain amount text, rounded half away from zero to 6
    places; NULL for missing and malformed cells."""
    c = col_of(c)
    return F.when(is_plain_amount(c), c.cast(dtype))


def previous_business_day(d: str | Column) -> Column:
    """Feed date of a run day: Monday goes back to Friday, any other day goes
    back one day (Sunday to Saturday, Saturday to Friday; no holidays)."""
    d = col_of(d)
    return F.date_sub(d, F.when(F.weekday(d) == 0, F.lit(3)).otherwise(F.lit(1)))


def feed_file_name(entity: str | Column, feed: str | Column, day: str | Column) -> Column:
    """<entity>_<feed>_<yyyyMMdd>.csv"""
    return F.format_string(
        "%s_%s_%s.csv", col_of(entity), col_of(feed), F.date_format(col_of(day), "yyyyMMdd")
    )


def feed_path(entity: str | Column, feed: str | Column, day: str | Column) -> Column:
    """inbound/<entity>/<yyyy>/<entity>_<feed>_<yyyyMMdd>.csv"""
    entity = col_of(entity)
    day = col_of(day)
    return F.concat_ws(
        "/", F.lit("inbound"), entity, F.date_format(day, "yyyy"), feed_file_name(entity, feed, day)
    )


def path_parts(path: str | Column) -> Column:
    """Struct (entity, feed, business_date) parsed from a feed path; all three
    NULL when the file name is not <ENT>_<Feed>_<yyyyMMdd>.csv or the date is
    not a calendar date."""
    path = col_of(path)
    ok = path.rlike(layout.FEED_FILE_PATTERN)
    day = F.try_to_date(F.regexp_extract(path, layout.FEED_FILE_PATTERN, 3), "yyyyMMdd")
    valid = ok & day.isNotNull()
    return F.struct(
        F.when(valid, F.regexp_extract(path, layout.FEED_FILE_PATTERN, 1)).alias("entity"),
        F.when(valid, F.regexp_extract(path, layout.FEED_FILE_PATTERN, 2)).alias("feed"),
        F.when(valid, day).alias("business_date"),
    )


def file_name_of(path: str | Column) -> Column:
    """Last component of a slash-separated path."""
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)


def format_accounting(c: str | Column) -> Column:
    """Accounting display text: rounded half away from zero to 2 decimals, ','
    between thousands, negatives (before rounding) inside parentheses without
    the sign; NULL stays NULL."""
    c = col_of(c)
    text = F.format_number(F.round(F.abs(c), 2), 2)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c < 0, F.concat(F.lit("("), text, F.lit(")"))
    ).otherwise(text)


def sum_amount(c: str | Column) -> Column:
    """Exact sum of a decimal column, 0 when nothing is summed, as
    DECIMAL(38,6)."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(layout.SUM_TYPE)
