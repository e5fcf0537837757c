"""Mixing sources to target weights by Poisson replication.

The target weight of a source and its size give the rate at which its documents
should repeat.  Each document gets a count from the Poisson distribution with
that rate, found by inversion at a point that a hash of the document sets, so a
run gives the same counts again.  All copies are then shuffled globally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import checked_broadcast
from ..storage import materialize

SEED = 11
#: Exponent of the size of a source in its default weight: 1 keeps the sizes, 0 makes all sources equal.
TEMPER = 0.7


def _inverted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The smallest count with a chance, and the chances of at most each count from there on."""
    for frame in frames:
        least, chances = [], []
        for rate in frame["rate"]:
            spread = 12 * np.sqrt(rate) + 20
            low = int(max(0, rate - spread))
            k = np.arange(low, int(rate + spread) + 1)
            if rate > 0:
                logs = np.concatenate([[0], np.cumsum(np.log(rate) - np.log(k[1:]))])
                p = np.exp(logs - logs.max())
                p = np.cumsum(p / p.sum())
            else:
                p = np.ones(1)
            least.append(low)
            chances.append(p[p < 1 - 1e-15].tolist())
        yield pd.DataFrame({"key": frame["key"], "least": least, "chances": chances})


def tempered_weights(documents: DataFrame, column: str = "source", temper: float = TEMPER) -> DataFrame:
    """``key`` and ``weight`` of each value of ``column``: its number of characters to the power ``temper``."""
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)
    return documents.groupBy(F.col(column).alias("key")).agg(F.pow(size, F.lit(temper)).alias("weight"))


def mix_sources(documents: DataFrame, weights: DataFrame, column: str = "source", growth: float = 1.0, seed: int = SEED) -> DataFrame:
    """Rows of ``documents`` repeated so that each ``column`` value's share of the characters comes to its target, in random order.

    ``weights`` has a ``key`` (null stands for rows without a source) and a ``weight`` each; sources without a positive weight are left out.  The result has about ``growth`` times the characters of those that are in.  Rows with equal ``doc_id`` and text get equal counts; columns stay as they are."""
    sizes = documents.groupBy(F.col(column).alias("key")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    targets = weights.filter("weight > 0").groupBy("key").agg(F.sum("weight").alias("weight"))
    rates = sizes.join(targets.withColumnRenamed("key", "k"), F.col("key").eqNullSafe(F.col("k")))
    total = rates.agg(F.sum("size").alias("sizes"), F.sum("weight").alias("weights"))
    rates = rates.crossJoin(F.broadcast(total)).select("key", (F.lit(growth) * F.col("sizes") * F.col("weight") / F.col("weights") / F.col("size")).alias("rate"))  # one row of totals
    kind = rates.schema["key"].dataType.simpleString()
    # a row per source; written first, so that its size is known and the join need not shuffle the texts
    counts = checked_broadcast(materialize(rates.mapInPandas(_inverted, f"key {kind}, least long, chances array<double>"), "counts"))

    point = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11) + 0.5) / F.lit(float(1 << 53))
    rows = documents.select(F.struct("*").alias("row"))
    times = F.col("least") + F.size(F.filter("chances", lambda c: c < F.col("point")))
    copies = (
        rows.join(counts, F.col(f"row.{column}").eqNullSafe(F.col("key")))
        .withColumn("point", point)
        .withColumn("times", times)
        .filter("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy"))
    )
    return copies.repartition("place").sortWithinPartitions("place").select("row.*")


def document_mixture(spark, sf_dir: str) -> DataFrame:
    """All documents with small sources raised and large ones lowered, shuffled for training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(documents, tempered_weights(documents))
