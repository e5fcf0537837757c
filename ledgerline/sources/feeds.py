"""The feed delivery catalog.

``feed_files`` has one row per delivery of a feed file.  A path can be
delivered more than once; its latest delivery (greatest ``received_at``, ties
broken by the larger ``delivery_id``) is the current one and replaces the
earlier ones.  Entity, feed type and business date exist only in the path.

The catalog is small next to the row tables (one row per file, not per
line), so the frames here are the broadcast side of the joins that pick rows
of current deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import path_parts
from ledgerline.operators.sizing import checked_broadcast


def deliveries(feed_files: DataFrame) -> DataFrame:
    """Every delivery with ``entity``, ``feed`` and ``business_date`` parsed
    from its path (NULL for paths of another form)."""
    return feed_files.select(
        "delivery_id", "path", "received_at", "header", path_parts("path").alias("p")
    ).select("delivery_id", "path", "received_at", "header", "p.entity", "p.feed", "p.business_date")


def current_deliveries(feed_files: DataFrame) -> DataFrame:
    """One row per distinct path: its latest delivery, the number of
    deliveries, the parsed path parts and the current header.

    Columns: path, entity, feed, business_date, delivery_id, received_at,
    deliveries, header.
    """
    latest = feed_files.groupBy("path").agg(
        F.max(F.struct("received_at", "delivery_id", "header")).alias("last"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return latest.select(
        "path",
        path_parts("path").alias("p"),
        F.col("last.delivery_id").alias("delivery_id"),
        F.col("last.received_at").alias("received_at"),
        "deliveries",
        F.col("last.header").alias("header"),
    ).select(
        "path",
        "p.entity",
        "p.feed",
        "p.business_date",
        "delivery_id",
        "received_at",
        "deliveries",
        "header",
    )


def current_of_feed(feed_files: DataFrame, feed: str) -> DataFrame:
    """Current deliveries of one feed type with a parsed business date."""
    return current_deliveries(feed_files).where(
        (F.col("feed") == feed) & F.col("business_date").isNotNull()
    )


def rows_of_current(rows: DataFrame, current: DataFrame, extra=("entity", "business_date")) -> DataFrame:
    """Rows of the current deliveries only, tagged with ``extra`` columns of
    their delivery.  The delivery side is broadcast after a size check, so
    the row table is not shuffled for this join."""
    side = checked_broadcast(current.select("delivery_id", *extra))
    return rows.join(side, "delivery_id")
