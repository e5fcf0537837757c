"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are cut into two halves.  If two of them differ in at most three
bits, one half differs in at most one; so each half is indexed with each of its
bits left out in turn, equal keys bring candidates together, and a bit count
verifies them.  Only distinct fingerprints take part, and what a key brings
together is linked by a spanning forest instead of by all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialize
from .components import connected_components
from .textbytes import map_batches, map_slices

SHINGLE = 3
DISTANCE = 3
SEED = 42
#: Keys that bring more fingerprints together than this are split further.
CROWD = 1_024
_UPPER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text the bits set in over half of its ``hashes``; 0 if it has none.

    Eight bits at a time are added up as the bytes of one integer, over at most 255 hashes."""
    n = np.diff(bounds)
    blocks = -(-n // 255)
    text = np.repeat(np.arange(len(n)), blocks)
    start = np.repeat(bounds[:-1], blocks) + 255 * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    out = np.zeros(len(n), np.uint64)
    if not len(text):
        return out
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    for low in range(8):
        part = np.add.reduceat((hashes >> np.uint64(low)) & _LANES, start)
        sums = np.add.reduceat(part.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        over = 2 * sums > n[n > 0][:, None]
        out[n > 0] |= (over.astype(np.uint64) << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(low))).sum(axis=1, dtype=np.uint64)
    return out


def _fingerprints(size: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, bounds = [], [0]
    digest = xxhash.xxh64_intdigest
    for text in batch.column("text").to_pylist():
        words = (text or "").encode().translate(_UPPER).split()
        line = b" ".join(words)
        end = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
        start = np.append(0, end[:-1] + 1)[: max(1, len(words) - size + 1)].tolist() if words else []
        end = (end[size - 1 :] if len(words) >= size else end[-1:]).tolist()
        hashes += [digest(line[a:b], SEED) for a, b in zip(start, end)]
        bounds.append(len(hashes))
    bits = majority_bits(np.array(hashes, np.uint64), np.array(bounds))
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])


def simhash(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``bits`` (64-bit fingerprint) of each row, from the hashes of its runs of ``size`` words."""
    return map_slices(documents.select("doc_id", "text"), lambda b: _fingerprints(size, b), f"doc_id {dict(documents.dtypes)['doc_id']}, bits long")


def close(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= distance


def link_crowd(bits: np.ndarray, distance: int, free: tuple[int, int], found: list[np.ndarray]) -> None:
    """Link fingerprints that agree outside the bits ``free`` but for a few: by search if they are few, else again by halves of ``free``.

    As one half of the free bits differs in at most one bit between neighbours, the next halves are indexed like the first.  With four free bits left no crowd is possible."""
    if len(bits) <= CROWD or free[1] - free[0] <= 4:
        rest = bits
        while len(rest) > 1:  # one tree after the other, breadth first
            queue, rest = rest[:1], rest[1:]
            while len(queue) and len(rest):
                near = close(rest, queue[0], distance)
                found.append(np.stack([np.full(near.sum(), queue[0], np.uint64), rest[near]]))
                queue, rest = np.concatenate([queue[1:], rest[near]]), rest[~near]
        return
    middle = sum(free) // 2
    for same, other in (((free[0], middle), (middle, free[1])), ((middle, free[1]), free[:1] + (middle,))):
        span = np.uint64((1 << same[1]) - (1 << same[0]))
        for bit in range(*same):
            key = bits & (span & ~np.uint64(1 << bit))
            order = np.argsort(key, kind="stable")
            cuts = np.flatnonzero(np.diff(key[order])) + 1
            for group in np.split(bits[order], cuts):
                if len(group) > 1:
                    link_crowd(group, distance, other, found)


def _links(distance: int):
    """For rows sorted by key: links between the fingerprints of each key, the last key of a batch waits for the next batch."""

    def of(key: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        found = [np.zeros((2, 0), np.uint64)]
        cuts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)]), len(key))
        size = np.diff(cuts)
        few = np.repeat(size <= 8, size)
        for step in range(1, 8):
            a = np.flatnonzero(few[:-step] & (key[:-step] == key[step:])) if len(key) > step else np.zeros(0, np.int64)
            a = a[close(bits[a], bits[a + step], distance)]
            found.append(np.stack([bits[a], bits[a + step]]))
        for g in np.flatnonzero(size > 8):
            half = (0, 32) if key[cuts[g]] >> 37 == 0 else (32, 64)
            link_crowd(bits[cuts[g] : cuts[g + 1]], distance, half, found)
        a, b = np.unique(np.sort(np.concatenate(found, axis=1).view(np.int64), axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            key, bits = batch.column("key").to_numpy(), batch.column("bits").to_numpy().view(np.uint64)
            if not len(key):
                continue
            last = int(np.searchsorted(key, key[-1]))
            if last or held and held[-1][0][-1] != key[0]:
                held.append((key[:last], bits[:last]))
                yield of(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((key[last:], bits[last:]))
        if held:
            yield of(*(np.concatenate(x) for x in zip(*held)))

    return run


def near_links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``bits`` within ``distance`` (3 at most) of each other."""
    if distance > 3:
        raise ValueError("two halves prove a distance of 3 bits at most")
    # key: which half, which of its bits is left out, and the half without that bit (the upper half comes first)
    half = F.when(F.col("v") < 32, F.shiftrightunsigned("bits", 32)).otherwise(F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)))
    keys = (
        fingerprints.select("bits").distinct()
        .select("bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("v"))
        .select((F.expr("shiftleft(bigint(v), 32)") + half.bitwiseAND(F.expr("~shiftleft(1L, v % 32)"))).alias("key"), "bits")
    )
    return map_batches(keys.repartition("key").sortWithinPartitions("key", "bits"), _links(distance), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, size: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest id that links of at most ``distance`` bits reach.

    Null, empty and blank texts have fingerprint zero and are linked like any other.  Rows with equal ids are kept apart only by their fingerprints; an empty table gives an empty result."""
    prints = materialize(simhash(documents, size), "simhash")
    least = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(materialize(near_links(prints, distance), "links"))
    least = least.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select("bits", "least", F.coalesce("root", "bits").alias("root"))
    least = least.join(least.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("bits", "component_id")
    return prints.join(least, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
