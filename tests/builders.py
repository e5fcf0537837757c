"""Small in-test inputs: feed catalogs, feed lines and workbook grids.

All account ids, amounts and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from ledgerline import layout

FEED_FILES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)


def rows_schema(feed: str) -> T.StructType:
    return T.StructType(
        [T.StructField("delivery_id", T.LongType()), T.StructField("source_file", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in layout.FEED_COLUMNS[feed]]
    )


ACCOUNTS = T.StructType(
    [T.StructField("list_name", T.StringType()), T.StructField("account", T.StringType()), T.StructField("desk", T.StringType())]
)
RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("report", T.StringType()),
        T.StructField("entities", T.ArrayType(T.StringType())),
        T.StructField("list_name", T.StringType()),
        T.StructField("requested_by", T.StringType()),
    ]
)
CELLS = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet_no", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


class Feeds:
    """Collects deliveries given as CSV-like (header, rows) pairs."""

    def __init__(self):
        self.files = []
        self.lines = {layout.REALIZED: [], layout.DAILY: []}

    def deliver(self, delivery_id, entity, feed, day, header, rows, received_at=None):
        path = f"inbound/{entity}/{day[:4]}/{entity}_{feed}_{day}.csv"
        received_at = received_at or dt.datetime(int(day[:4]), int(day[4:6]), int(day[6:])) + dt.timedelta(hours=20)
        self.files.append((delivery_id, path, received_at, list(header)))
        for r in rows:
            values = dict(zip(header, r))
            self.lines[feed].append(
                (delivery_id, path, *[values.get(c) for c in layout.FEED_COLUMNS[feed]])
            )
        return path

    def frames(self, spark):
        return (
            spark.createDataFrame(self.files, FEED_FILES),
            spark.createDataFrame(self.lines[layout.REALIZED], rows_schema(layout.REALIZED)),
            spark.createDataFrame(self.lines[layout.DAILY], rows_schema(layout.DAILY)),
        )


def accounts(spark, ids, list_name="core_pl"):
    return spark.createDataFrame([(list_name, a, "desk") for a in ids], ACCOUNTS)


def runs(spark, items):
    """items: (run_id, report, as_of 'YYYY-MM-DD', entities, list_name[, requested_at])"""
    out = []
    for it in items:
        run_id, report, as_of, entities, list_name = it[:5]
        d = dt.date.fromisoformat(as_of)
        req = it[5] if len(it) > 5 else dt.datetime(d.year, d.month, d.day, 8, 0)
        out.append((run_id, req, d, report, entities, list_name, "test"))
    return spark.createDataFrame(out, RUNS)
