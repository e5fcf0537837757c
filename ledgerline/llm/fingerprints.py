"""Document fingerprints: one-permutation MinHash, densified and packed.

Each run of five words is hashed once; the hash picks a bin, and a bin keeps
its smallest hash.  Empty bins copy a full one that a second hash of the bin
and the attempt selects, so two texts fill equal bins alike.  Only the low
four bits of each bin are stored, one hexadecimal digit a bin, and the chance
that those agree by accident is taken out of the likeness.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize
from .textbytes import buffer_of, map_batches, mix, shingles, slices, word_bounds, words

BINS = 512
BITS = 4
SHINGLE = 5
#: Documents of neighbouring ids that are read one after the other, about; in very large tables a stretch holds more, as there are at most so many of them.
STRETCH = 4_096
STRETCHES = 4_000
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The low bits of each text's bins, and which texts have a word at all."""
    data, offsets = buffer_of(texts)
    start, _, code = words(data)
    code, text, _ = shingles(code, word_bounds(start, offsets), SHINGLE)
    place = text * BINS + (code >> np.uint64(64 - 9)).astype(np.int64)
    order = np.sort(place.astype(np.uint64) << np.uint64(38) | (code & np.uint64((1 << 38) - 1)))
    place = order >> np.uint64(38)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
    bins = np.full(len(texts) * BINS, -1, np.int64)
    bins[place[first].astype(np.int64)] = (order[first] & np.uint64((1 << 38) - 1)).astype(np.int64)
    bins = bins.reshape(-1, BINS)
    some = (bins >= 0).any(axis=1)
    filled = bins.copy()
    row, column = np.nonzero((bins < 0) & some[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        other = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)[column]
        value = bins[row, other]
        full = value >= 0
        filled[row[full], column[full]] = value[full]
        row, column = row[~full], column[~full]
    # the bits that are kept depend on the bin too: a hash that fills many bins agrees by accident in few of them
    low = mix(filled.astype(np.uint64) * np.uint64(BINS) + np.arange(BINS, dtype=np.uint64)) & np.uint64((1 << BITS) - 1)
    return low.astype(np.uint8), some


def packed(bins: np.ndarray, some: np.ndarray) -> pa.Array:
    """One hexadecimal digit a bin; an empty string for texts without words."""
    digits = _DIGITS[bins].tobytes().decode()
    return pa.array([digits[i * BINS : (i + 1) * BINS] if x else "" for i, x in enumerate(some)], pa.string())


def likeness(a: np.ndarray, has_a: np.ndarray, b: np.ndarray, has_b: np.ndarray) -> np.ndarray:
    """Estimated share of common word runs: 1 for two texts without words, 0 if only one has none."""
    chance = 2.0**-BITS
    same = np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return np.where(has_a & has_b, same, (has_a == has_b).astype(float))


def fingerprint(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row; null texts count as empty and have an empty fingerprint."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed(*signatures(part.column("text")))], ["doc_id", "fingerprint"])

    return map_batches(documents.select("doc_id", "text"), run, f"doc_id {dict(documents.dtypes)['doc_id']}, fingerprint string")


def _stretch_of(rows: DataFrame) -> Column:
    """Number of the stretch that a row's ``doc_id`` lies in; all hold about equally many rows, however ids are spread."""
    parts = min(STRETCHES, -(-rows.count() // STRETCH))
    shares = [i / parts for i in range(1, parts)]
    borders = sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 10 * STRETCHES)).first()[0] or [])) if shares else []
    if not borders:
        return F.lit(0).cast("long")
    array = F.split(F.lit(",".join(map(str, borders))), ",").cast("array<bigint>")
    # binary search for the number of borders up to the id
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(borders).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(array, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at)).cast("long")


def with_successors(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in stretches of neighbouring ids (``stretch``), each followed by the first row of the next (``extra``).

    Rows lie in the order (stretch, extra, doc_id) within a partition; the last stretch is followed by the table's first row.  Texts are shuffled once."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    stretch = _stretch_of(rows)
    firsts = rows.groupBy(stretch.alias("stretch")).agg(F.min("doc_id").alias("doc_id"))
    # one row a stretch: each stretch's first document goes to the one before, the very first to the last
    back = firsts.select("doc_id", F.coalesce(F.lag("stretch").over(Window.orderBy("stretch")), F.max("stretch").over(Window.partitionBy())).alias("before"))
    # written first, so that its size is known and the join need not shuffle the texts
    back = materialize(back, "stretches")
    return (
        rows.join(back, "doc_id", "left")
        .select("doc_id", "text", F.explode(F.array_compact(F.array(F.struct(stretch.alias("stretch"), F.lit(0).alias("extra")), F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("stretch"), F.lit(1).alias("extra")))))).alias("at"))
        .select("at.stretch", "at.extra", "doc_id", "text")
        .repartition("stretch")
        .sortWithinPartitions("stretch", "extra", "doc_id", F.xxhash64("text"))
    )


def _compare(batches):
    """Fingerprints of each text, its edited text and the next text; one row waits for its successor."""
    held = None
    for batch in batches:
        for part in slices(batch):
            table = pa.Table.from_batches([part] if held is None else [held, part]).combine_chunks().to_batches()[0]
            held = table.slice(table.num_rows - 1)
            texts, extra = table.column("text").to_pylist(), np.array(table.column("extra").to_pylist())
            at = [i for i in range(len(texts) - 1) if not extra[i]]
            if not at:
                continue
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in at]
            own, has = signatures(table.column("text"))
            new, new_has = signatures(pa.array(edited, pa.large_string()))
            at = np.array(at)
            yield pa.RecordBatch.from_arrays(
                [
                    table.column("doc_id").take(pa.array(at)), pa.array([len(texts[i]) for i in at], pa.int64()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()), packed(own[at], has[at]), packed(new, new_has),
                    pa.array(likeness(own[at], has[at], new, new_has)), pa.array(likeness(own[at], has[at], own[at + 1], has[at + 1])),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint of each text, and its likeness to an edited version and to the next document.

    The edited text has its last half (rounded down) replaced by as many characters from the start of the next document by ``doc_id``, or by all it has; the last document is followed by the first.  Null texts count as empty; rows with equal ids follow each other in the order of a hash of their text; an empty table gives an empty result."""
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_batches(with_successors(documents), _compare, schema)


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, measured against edits of known size."""
    return compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
