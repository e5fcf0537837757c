"""Session helpers: a configured SparkSession and shipping this package to
the Python workers of jobs that run Python on executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set = set()


def build_session(master: str | None = None, app_name: str = "ledgerline", shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A SparkSession with the settings the jobs expect: UTC session time
    zone, adaptive execution (partition coalescing and skew splitting), and
    any extra ``conf`` given as keyword arguments (dots written as ``__``)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in conf.items():
        b = b.config(k.replace("__", "."), v)
    return b.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make ``ledgerline`` importable by the session's Python workers.

    Jobs that run Python on executors (workbook decoding) refer to functions
    of this package; a zip of the package is added with ``addPyFile`` once
    per application.  Where the package is installed on the executors
    already, this only adds a redundant copy earlier on their path.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="ledgerline-pkg-"), "ledgerline.zip")
    with zipfile.ZipFile(target, "w") as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.join("ledgerline", os.path.relpath(full, pkg)))
    sc.addPyFile(target)
    _shipped.add(sc.applicationId)
