"""Hashed character n-grams of words, as features for linear text models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textbytes import buffer_of

BUCKETS = 1 << 16

#: Letters stay; every other ASCII byte becomes a blank.
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)


def folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of the texts with blanks for what isn't a letter, and where each text begins."""
    data, offsets = buffer_of(pc.utf8_lower(pc.fill_null(texts, "")))
    return _FOLD[data], offsets


def grams(data: np.ndarray, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: where the n-grams of words begin, and their buckets.

    A word's n-grams include the blank before and after it, so beginnings and
    endings of words have n-grams of their own."""
    blank = data == 0x20
    for n in sizes:
        if len(data) < n:
            continue
        m = len(data) - n + 1
        code, whole = np.zeros(m, np.uint32), np.ones(m, bool)
        for k in range(n):
            code = code * np.uint32(0x01000193) + data[k : k + m]
            if 0 < k < n - 1:
                whole &= ~blank[k : k + m]
        at = np.flatnonzero(whole)
        code = code[at] ^ (code[at] >> np.uint32(15))
        yield at, (code * np.uint32(0x2C1B3C6D) >> np.uint32(16)).astype(np.int64)


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(5)) == 0


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``rows`` (all when it has fewer), picked by a hash of ``key``."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int(most / total * (1 << 30)))
