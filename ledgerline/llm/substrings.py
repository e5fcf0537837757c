"""Removal of passages that occur more than once in a corpus.

A window is a run of words.  Every window has a minimiser, the smallest hash of
the shorter runs in it, and equal windows have equal ones; consecutive windows
that share a minimiser travel as one packed string to its bucket, where sorting
finds the windows that occur more than once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import checked_broadcast
from ..storage import materialize
from .textbytes import buffer_of, map_batches, map_slices, shingles, word_bounds, words

WINDOW = 35
#: Windows that a bucket may get, in however many packed strings; those of fuller buckets are counted one by one.
BUCKET = 1 << 18
#: Buckets that can be fuller than the above, at most.
FULL_BUCKETS = 100_000
#: Windows that are sorted together.
SORTED = 1 << 20


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, by doubling spans."""
    span, now = 1, values
    while 2 * span <= width:
        now = np.minimum(now[:-span], now[span:])
        span *= 2
    return np.minimum(now[: len(now) - (width - span)], now[width - span :]) if width > span else now


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows: text, first word (in that text), hash and minimiser."""
    data, offsets = buffer_of(texts)
    start, _, code = words(data)
    bounds = word_bounds(start, offsets)
    if len(code) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    short = max(1, window // 4)
    at = np.arange(len(code))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    whole = np.flatnonzero(at + window <= bounds[1:][text])
    least = sliding_minimum(shingles(code, np.array([0, len(code)]), short)[0], window - short + 1)
    code = shingles(code, np.array([0, len(code)]), window)[0]
    return text[whole], whole - bounds[text[whole]], code[whole], least[whole]


def _runs(text: np.ndarray, first: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Where runs of consecutive windows with one minimiser begin, and the number of windows."""
    new = np.append(True, (text[1:] != text[:-1]) | (first[1:] != first[:-1] + 1) | (least[1:] != least[:-1]))[: len(text)]
    return np.append(np.flatnonzero(new), len(text))


def _keys(batch: pa.RecordBatch | pa.Table, index: np.ndarray) -> list[pa.Array | pa.ChunkedArray]:
    return [batch.column(k).take(pa.array(index)) for k in ("doc_id", "text_key")]


def _pack(window: int, full: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    """A row per run: its document, first word, bucket and packed window hashes."""
    text, first, code, least = _windows(batch.column("text"), window)
    keep = ~np.isin(least, full)
    text, first, code, least = text[keep], first[keep], code[keep], least[keep]
    cuts = _runs(text, first, least)
    packed = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(code))])
    return pa.RecordBatch.from_arrays([*_keys(batch, text[cuts[:-1]]), pa.array(first[cuts[:-1]]), pa.array(least[cuts[:-1]].view(np.int64)), packed], ["doc_id", "text_key", "first", "bucket", "windows"])


def _sizes(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    bucket, n = np.unique(_windows(batch.column("text"), window)[3].view(np.int64), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(n.astype(np.int64))], ["bucket", "n"])


def _loose(window: int, full: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    """A row per window of the fullest buckets."""
    text, first, code, least = _windows(batch.column("text"), window)
    keep = np.isin(least, full)
    return pa.RecordBatch.from_arrays([*_keys(batch, text[keep]), pa.array(first[keep]), pa.array(code[keep].view(np.int64)), pa.array(least[keep].view(np.int64))], ["doc_id", "text_key", "first", "code", "bucket"])


def _repeated(window: int):
    """For packed runs sorted by bucket: word ranges covered by windows that occur again."""

    def of(rows: pa.Table) -> list[pa.RecordBatch]:
        size = pc.binary_length(rows.column("windows")).to_numpy().astype(np.int64) // 8
        code = np.frombuffer(b"".join(rows.column("windows").to_pylist()), np.uint64)
        run = np.repeat(np.arange(rows.num_rows), size)
        bucket = rows.column("bucket").to_numpy()[run]
        order = np.argsort(code, kind="stable")
        same = (code[order[1:]] == code[order[:-1]]) & (bucket[order[1:]] == bucket[order[:-1]])
        again = np.zeros(len(code) + 1, bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        again = again[:-1]
        inner = np.append(False, run[1:] == run[:-1])[: len(run)]
        begin = np.flatnonzero(again & ~(inner & np.append(False, again[:-1])[: len(run)]))
        end = np.flatnonzero(again & ~(np.append(inner[1:], False)[: len(run)] & np.append(again[1:], False)[: len(run)]))
        first = rows.column("first").to_numpy()[run[begin]] - (np.cumsum(size) - size)[run[begin]]
        return pa.Table.from_arrays([*_keys(rows, run[begin]), pa.array(first + begin), pa.array(first + end + window)], ["doc_id", "text_key", "start", "end"]).to_batches()

    def run(batches):
        held, n = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            n += batch.column("windows").nbytes // 8
            if n >= SORTED:
                rows = pa.Table.from_batches(held)
                bucket = rows.column("bucket").to_numpy()
                last = int(np.searchsorted(bucket, bucket[-1]))
                if last:
                    yield from of(rows.slice(0, last))
                    held, n = rows.slice(last).to_batches(), 0
        if held:
            yield from of(pa.Table.from_batches(held))

    return run


def repeated_ranges(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ranges of words (``start`` to before ``end``, from 0) that windows occurring more than once cover.

    The buckets' sizes are counted first: windows of the few fullest ones are counted by an aggregation that adds up before it shuffles, so no task gets all copies of a common passage."""
    rows = documents.select("doc_id", F.hash("text").alias("text_key"), "text")
    kind = f"doc_id {dict(documents.dtypes)['doc_id']}, text_key int"
    sizes = materialize(map_slices(rows.select("text"), lambda b: _sizes(window, b), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).filter(F.col("n") > BUCKET), "buckets")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    # at most FULL_BUCKETS buckets can hold over this share of all windows
    full = np.array([r.bucket for r in sizes.filter(F.col("n") > total // FULL_BUCKETS).collect()], np.int64).view(np.uint64)
    packed = map_slices(rows, lambda b: _pack(window, full, b), f"{kind}, first long, bucket long, windows binary")
    found = map_batches(packed.repartition("bucket").sortWithinPartitions("bucket"), _repeated(window), f"{kind}, start long, end long")
    if not len(full):
        return found
    loose = map_slices(rows, lambda b: _loose(window, full, b), f"{kind}, first long, code long, bucket long")
    # written first, so that its size is known: if it is small, the copies of a common window stay where they are
    again = materialize(loose.groupBy("bucket", "code").count().filter("count > 1").drop("count"), "again")
    return found.unionByName(loose.join(checked_broadcast(again), ["bucket", "code"], "left_semi").select("doc_id", "text_key", F.col("first").alias("start"), (F.col("first") + window).alias("end")))


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts, n_words, n_removed, digest = [], [], [], []
    for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
        raw = (text or "").encode()
        parts = raw.split()
        n_words.append(len(parts))
        if ranges:
            gone = np.zeros(len(parts) + 1, np.int32)
            np.add.at(gone, [r["start"] for r in ranges], 1)
            np.add.at(gone, [r["end"] for r in ranges], -1)
            gone = np.cumsum(gone[:-1]) > 0
            start, _, _ = words(np.frombuffer(raw + b"\n", np.uint8))
            start = np.append(start, len(raw))
            turn = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
            text = b"".join(raw[start[a] : start[b]] for a, b in zip(turn[::2], turn[1::2])).decode()
            parts = [w for w, g in zip(parts, gone) if not g]
        texts.append(text)
        n_removed.append(n_words[-1] - len(parts))
        digest.append(hashlib.sha256(b" ".join(parts)).hexdigest())
    return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digest, pa.string())], ["row", "text", "n_words", "n_removed", "kept_sha256"])


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row's text without the words of windows that occur more than once in the input.

    ``row`` holds the other columns as they were, ``text`` what is kept with its own white space, ``n_words`` and ``n_removed`` count words, ``kept_sha256`` is the digest of the kept words joined by blanks.  All copies of a passage go, also within one text.  Null texts stay null and have no words; repeated rows are copies of each other; texts shorter than a window stay whole."""
    ranges = materialize(repeated_ranges(documents, window), "ranges")
    ranges = ranges.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    rows = documents.select(F.struct(*(f"`{c}`" for c in documents.columns if c != "text")).alias("row"), "text", F.hash("text").alias("text_key"))
    same = rows["row.doc_id"].eqNullSafe(ranges["doc_id"]) & (rows["text_key"] == ranges["text_key"])
    joined = rows.join(ranges.hint("shuffle_hash"), same, "left").select("row", "text", "ranges")
    schema = joined.select("row", "text").schema
    for name, kind in (("n_words", "long"), ("n_removed", "long"), ("kept_sha256", "string")):
        schema = schema.add(name, kind)
    return map_slices(joined, _cut, schema)


def document_repeats(spark, sf_dir: str) -> DataFrame:
    """How much of each document occurs elsewhere, and a digest of what is left."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("row.doc_id", "n_words", "n_removed", "kept_sha256")
