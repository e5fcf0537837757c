"""Packing of tokenized documents into sequences of one length.

Documents longer than a sequence fill sequences of their own; what is left of
each is a piece.  A linear program over the histogram of piece lengths chooses
patterns of pieces that fill a sequence, and ranked pieces are dealt to them.
Pieces that no full pattern takes are strung together and cut where a sequence
ends, so they need no padding.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ..storage import materialize
from .cutting import cutting_patterns
from .textbytes import map_slices
from .tokens import WordTokens

LENGTH = 2_048
END = 1
#: Share of a sequence that a pattern may leave empty.
WASTE = 0.005
#: Pieces that are ranked in one go.
RANKED = 10_000
VOCABULARY = "word_bpe_49k.json"


def _token_bytes(path: str, literal: bool, texts: pa.Array) -> list[bytes]:
    """The ids of each text with the closing one, as little-endian unsigned 32-bit integers."""
    ids, bounds = WordTokens.at(path, literal).encode(texts)
    data, end = ids.astype("<u4", copy=False).tobytes(), np.array([END], "<u4").tobytes()
    return [data[4 * a : 4 * b] + end for a, b in zip(bounds[:-1], bounds[1:])]


def _checksums(path: str, literal: bool, length: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Number of tokens of each text and the checksum of each ``length`` of them."""
    ids = _token_bytes(path, literal, batch.column("text"))
    sums = [[zlib.crc32(x[a : a + 4 * length]) for a in range(0, len(x), 4 * length)] for x in ids]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(sums, pa.list_(pa.int64()))], ["doc_id", "text_key", "tokens", "sums"])


def _cut_checksums(path: str, literal: bool, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Checksums of the pieces of texts that were cut elsewhere."""
    ids = _token_bytes(path, literal, batch.column("text"))
    sums = [[zlib.crc32(x[4 * p["start"] : 4 * (p["start"] + p["length"])]) for p in pieces] for x, pieces in zip(ids, batch.column("pieces").to_pylist())]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("pieces"), pa.array(sums, pa.list_(pa.int64()))], ["doc_id", "pieces", "sums"])


def running_total(rows: DataFrame, group: str, weight: Column, name: str, salts: int) -> DataFrame:
    """Add the sum of ``weight`` over the rows of the same ``group`` that come before.

    Rows are dealt to ``salts`` parts by hash: sums within a part and before a part add up, so a group with most of the rows is not summed in one task."""
    rows = rows.withColumns({"weight": weight, "salt": F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(salts))})
    parts = rows.groupBy(group, "salt").agg(F.sum("weight").alias("sum"))
    over = Window.partitionBy(group).orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "salt", F.coalesce(F.sum("sum").over(over), F.lit(0)).alias("ahead"))
    over = Window.partitionBy(group, "salt").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(name, F.coalesce(F.sum("weight").over(over), F.lit(0)))
    return rows.join(parts, [group, "salt"]).withColumn(name, F.col(name) + F.col("ahead")).drop("weight", "salt", "ahead")


def deal(patterns: list[tuple[np.ndarray, int]], sizes: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """For each size and pattern: size, the ranks it takes (from, to), pieces a sequence, first sequence, first slot."""
    taken, sequence, out = np.zeros(len(sizes), np.int64), 0, []
    for counts, times in patterns:
        slot = 0
        for k in np.flatnonzero(counts):
            out.append((int(sizes[k]), int(taken[k]), int(taken[k] + counts[k] * times), int(counts[k]), sequence, slot))
            taken[k] += counts[k] * times
            slot += int(counts[k])
        sequence += times
    return out


def pack(documents: DataFrame, tokenizer: str, length: int = LENGTH, literal: bool = False) -> DataFrame:
    """Pieces of the rows' token ids and where they lie in sequences of ``length``.

    ``doc_id``, ``start`` and ``length`` (which of the document's ids), ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``doc_tokens`` (with the closing id), ``sequence_id`` and ``offset`` (where the piece lies).  Each id lies in exactly one piece.  The last sequences are powers of two long.  ``tokenizer`` is the path of a word-based BPE vocabulary on the executors; with ``literal``, names of its special tokens in a text count as ordinary text.  Null and empty texts have the closing id alone; texts longer than a sequence fill several; repeated rows are packed as often as they occur; an empty table gives an empty result; other columns are ignored."""
    source = documents.select("doc_id", F.hash("text").alias("text_key"), "text")
    kind = f"doc_id {dict(documents.dtypes)['doc_id']}"
    tokens = materialize(map_slices(source, lambda b: _checksums(tokenizer, literal, length, b), f"{kind}, text_key int, tokens long, sums array<long>"), "tokens")
    rest = (F.col("tokens") % length).cast("int")
    # sizes are exact up to 255 and rounded up by less than 1/128 above
    width = F.expr(f"greatest(1, shiftleft(1, greatest(0, length(bin(tokens % {length})) - 8)))")
    rows = tokens.select("*", rest.alias("rest"), F.floor(F.col("tokens") / length).alias("whole"), (F.ceil(rest / width) * width).cast("int").alias("size"))

    demand = sorted(map(tuple, rows.filter("rest > 0").groupBy("size").count().collect()))
    sizes, counts = np.array([s for s, _ in demand], np.int64), np.array([n for _, n in demand], float)
    patterns = [(c, n) for c, n in cutting_patterns(sizes, counts, length) if c @ sizes >= (1 - WASTE) * length]
    salts = int(counts.sum()) // RANKED + 1
    spark = documents.sparkSession
    plan = spark.createDataFrame(deal(patterns, sizes), "plan_size int, first long, last long, each long, sequence long, slot long")
    dealt = running_total(rows.filter("rest > 0"), "size", F.lit(1), "rank", salts)
    # the plan has a row per pattern and size at most, whatever the number of documents
    fits = (F.col("size") == F.col("plan_size")) & F.col("rank").between(F.col("first"), F.col("last") - 1)
    dealt = materialize(dealt.join(F.broadcast(plan), fits, "left").select("doc_id", "text_key", "tokens", "rest", "whole", F.element_at("sums", -1).alias("ids_crc32"), (F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))).alias("sequence_id"), (F.col("slot") + (F.col("rank") - F.col("first")) % F.col("each")).alias("slot")), "dealt")
    shape = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    start = (F.col("tokens") - F.col("rest")).alias("start")

    over = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    in_patterns = dealt.filter("sequence_id is not null").select("doc_id", start, F.col("rest").cast("long").alias("length"), "ids_crc32", F.col("tokens").alias("doc_tokens"), "sequence_id", F.coalesce(F.sum("rest").over(over), F.lit(0)).alias("offset"))
    used = sum(n for _, n in patterns)

    long = running_total(rows.filter("whole > 0").withColumn("all", F.lit(0)), "all", F.col("whole"), "before", salts)
    filled = long.select("doc_id", "tokens", "before", F.posexplode(F.slice("sums", F.lit(1), F.col("whole").cast("int"))).alias("k", "ids_crc32")).select("doc_id", (F.col("k") * F.lit(length).cast("long")).alias("start"), F.lit(length).cast("long").alias("length"), "ids_crc32", F.col("tokens").alias("doc_tokens"), (used + F.col("before") + F.col("k")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    used += rows.agg(F.sum("whole")).first()[0] or 0

    strung = dealt.filter("sequence_id is null")
    total = strung.agg(F.sum("rest")).first()[0] or 0
    # the last sequence is parted into powers of two
    marks, at = [total - total % length], total - total % length
    for bit in reversed(range(length.bit_length())):
        if total % length >> bit & 1:
            at += 1 << bit
            marks.append(at)
    line = running_total(strung.withColumn("all", F.lit(0)), "all", F.col("rest"), "a", salts).withColumn("b", F.col("a") + F.col("rest"))
    ends = F.array_union(F.array((F.floor(F.col("a") / length) + 1) * length), F.array(*(F.lit(m).cast("long") for m in marks)))
    points = F.array_sort(F.array_distinct(F.concat(F.array("a", "b"), F.filter(ends, lambda x: (x > F.col("a")) & (x < F.col("b"))))))
    mark = F.size(F.filter(F.array(*(F.lit(m).cast("long") for m in marks)), lambda m: m <= F.col("x")))
    pieces = (
        line.withColumn("points", points).withColumn("parts", F.size("points") - 1)
        .select("*", F.posexplode(F.slice("points", F.lit(1), F.size("points") - 1)).alias("k", "x"))
        .withColumn("length", F.element_at("points", F.col("k") + 2) - F.col("x"))
        .withColumn("sequence_id", used + F.when(mark == 0, F.floor(F.col("x") / length)).otherwise(marks[0] // length + mark - 1))
        .withColumn("offset", F.when(mark == 0, F.col("x") % length).otherwise(F.col("x") - F.element_at(F.array(*(F.lit(m).cast("long") for m in marks)), F.greatest(mark, F.lit(1)))))
        .select("doc_id", "text_key", (F.col("tokens") - F.col("rest") + F.col("x") - F.col("a")).alias("start"), "length", "ids_crc32", F.col("tokens").alias("doc_tokens"), "sequence_id", "offset", "parts")
    )
    pieces = materialize(pieces, "strung")
    cut = materialize(pieces.filter("parts > 1").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "length", "doc_tokens", "sequence_id", "offset")).alias("pieces")), "cut")
    texts = source.join(cut.withColumnsRenamed({"doc_id": "id", "text_key": "key"}), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).dropDuplicates(["doc_id", "text_key"])
    schema = texts.select("doc_id", "pieces").schema.add("sums", ArrayType(LongType()))
    again = map_slices(texts.select("doc_id", "text", "pieces"), lambda b: _cut_checksums(tokenizer, literal, b), schema)
    again = again.select("doc_id", F.explode(F.arrays_zip("pieces", "sums")).alias("p")).select("doc_id", "p.pieces.*", F.col("p.sums").alias("ids_crc32"))
    parts = [x.select(*shape) for x in (in_patterns, filled, pieces.filter("parts = 1"), again)]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def document_sequences(spark, sf_dir: str) -> DataFrame:
    """All documents packed into sequences for training; the vocabulary lies in the folder that TOKENIZER_DIR names."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
