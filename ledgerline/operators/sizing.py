"""Size-checked broadcast.

A side is broadcast only while Spark's own estimate of its bytes, taken from
the files it reads now, is below a bound; above it the plain DataFrame is
returned and Spark plans a shuffle join (with adaptive execution free to
re-plan it once real sizes are known).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Estimated bytes of a side that is broadcast, at most.
BROADCAST_BYTES = 32 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Upper estimate of the size of ``df`` by Spark's optimizer; runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it is estimated at ``max_bytes`` or less, else ``df``."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
