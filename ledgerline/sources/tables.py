"""Reading the desk's input tables.

Every input is a Parquet table named after its content (``feed_files``,
``realized_rows``, ...) inside one folder; the folder is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "feed_files",
    "realized_rows",
    "daily_rows",
    "statement_cells",
    "account_list",
    "report_runs",
    "fx_rates",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one folder, e.g. ``Tables(spark, d).feed_files``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
