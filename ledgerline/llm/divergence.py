"""How much the vocabularies of sources differ within each language.

``CountVectorizer`` gives the vocabulary of each language and exact sparse count
vectors of the documents; their sums per source make smoothed term frequencies.
Sources are compared pair by pair, and the terms that set a source apart from its
language are ranked.  Frequencies are integers in billionths, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize
from .textbytes import map_batches, map_slices

LEAST_DOCUMENTS = 30
#: Added to each count, so that a term that a source lacks has a frequency too.
SMOOTHING = 5
ONE = 1_000_000_000
#: Terms per source that are reported, at most.
TOP = 50
#: Terms of one language that are compared at a time.
BLOCK = 512
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Parts a language from a term; no term holds it.
MARK = "\x1f"


def _terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    text = pc.ascii_trim(pc.replace_substring_regex(pc.ascii_lower(batch.column("text")), BETWEEN_TERMS, " "), " ")
    terms = pc.split_pattern(text, " ")
    size = terms.value_lengths().to_numpy(zero_copy_only=False)
    lead = batch.column("lang").take(pa.array(np.repeat(np.arange(len(size)), size)))
    led = pc.binary_join_element_wise(lead, terms.flatten(), MARK)
    offsets = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
    return pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("source"), pa.ListArray.from_arrays(offsets, led)], ["lang", "source", "terms"])


def document_terms(documents: DataFrame) -> DataFrame:
    """``lang``, ``source`` and ``terms`` of each row; a term is led by its language.

    Terms are runs of letters and other characters outside ASCII; only A-Z are lower-cased.  A text without any has one empty term."""
    rows = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return map_slices(rows, _terms, "lang string, source string, terms array<string>")


def source_counts(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``count`` of the terms that at least ``least`` documents of the language hold.

    As each term is led by its language, one fit finds the vocabularies of all languages."""
    spark, terms = documents.sparkSession, materialize(document_terms(documents), "terms")  # read twice: by the fit and for the vectors
    # a vocabulary may not be empty, so it gets a word that is no term
    never = spark.range(least).select(F.lit("").alias("lang"), F.lit("").alias("source"), F.array(F.lit(MARK)).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(least), vocabSize=(1 << 31) - 1).fit(terms.union(never))
    vector, group = F.unwrap_udt("vector"), F.xxhash64("lang", "source").alias("group")
    groups = terms.select("lang", "source", group).distinct()
    counts = (
        model.transform(terms)
        .select(group, F.explode(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("n"))).alias("x"))
        .groupBy("group", "x.index").agg(F.sum("x.n").cast("long").alias("count"))  # numbers alone, as there are many of these rows
    )
    names = spark.createDataFrame(pa.table({"index": np.arange(len(model.vocabulary), dtype=np.int32), "term": pa.array(model.vocabulary, pa.string())}))
    return counts.join(names, "index").join(groups, "group").select("lang", "source", F.substring_index("term", MARK, -1).alias("term"), "count").filter("term <> ''")


def frequency(count: str, total: str) -> Column:
    """Smoothed frequency in billionths, at least 1, of a language with ``vocabulary`` terms."""
    return F.expr(f"1 + (({count} + {SMOOTHING}) * {ONE}BD) div greatest({total} + {SMOOTHING} * vocabulary, 1)")


def _pair_sums(empty: dict[str, np.ndarray]):
    """For rows of terms with the sources that hold them: how much they add to the distance of each pair of sources.

    ``empty`` has the frequencies, per language and source number, of terms that a source lacks.  The distance of two sources over terms that both lack is known without a look at the terms; what is added here corrects it for terms that one or both hold."""

    def run(batches):
        found = {lang: np.zeros((len(b), len(b)), np.int64) for lang, b in empty.items()}
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                langs = batch.column("lang").to_pylist()
                for lang in set(langs):
                    held = batch.column("held").filter(pa.array([x == lang for x in langs]))
                    term = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
                    own, value = (held.flatten().field(k).to_numpy() for k in ("number", "frequency"))
                    base, out = empty[lang], found[lang]
                    lone = np.abs(value[:, None] - base) - np.abs(base[own][:, None] - base)
                    np.add.at(out, own, lone)
                    for step in range(1, len(base)):
                        i = np.flatnonzero(term[step:] == term[:-step])
                        if not len(i):
                            break
                        g, h, p, q = own[i], own[i + step], value[i], value[i + step]
                        np.add.at(out, (g, h), np.abs(p - q) - np.abs(p - base[h]) - np.abs(q - base[g]) + np.abs(base[g] - base[h]))
        for lang, sums in found.items():
            sums = sums + sums.T
            g, h = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(g), pa.string()), pa.array(g.astype(np.int32)), pa.array(h.astype(np.int32)), pa.array(sums[g, h])], ["lang", "number", "other", "sum"])

    return run


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: distances between sources, and the terms that mark a source.

    Part ``pair`` has each other source of the language with the sum of the differences of all terms' frequencies.  Part ``term`` has the ``top`` terms that are more frequent in the source than in its language, with the difference.  Values are in billionths; ranks start at 1, equal values rank by item.  Null columns count as empty text; a source without terms is compared too, and a language in which no term is frequent enough has distances of 0.  Repeated rows count each time; texts of any length are read whole; an empty table gives an empty result; other columns are ignored."""
    counts = materialize(source_counts(documents, least), "counts")
    by_term = counts.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"))
    langs = by_term.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("in_lang").alias("lang_total"))
    groups = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "vocabulary", "lang_total"]).withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    groups = materialize(groups.withColumn("empty", frequency("0", "total")), "groups")

    # a row per source and language; the result has one for each pair of them
    empty: dict[str, list[int]] = {}
    for r in groups.select("lang", "number", "empty").orderBy("lang", "number").collect():
        empty.setdefault(r.lang, []).append(r.empty)
    rows = counts.join(groups, ["lang", "source"]).withColumn("frequency", frequency("count", "total"))
    held = rows.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "frequency")).alias("held"))
    sums = map_batches(held.select("lang", "held"), _pair_sums({k: np.array(v, np.int64) for k, v in empty.items()}), "lang string, number int, other int, sum long")
    sums = sums.groupBy("lang", "number", "other").agg(F.sum("sum").alias("sum"))
    others = groups.groupBy("lang").agg(F.collect_list(F.struct(F.col("number").alias("other"), F.col("source").alias("item"), F.col("empty").alias("other_empty"))).alias("others"))
    pairs = groups.join(others, "lang").select("lang", "source", "number", "vocabulary", "empty", F.explode("others").alias("o")).select("*", "o.*").filter("number <> other")
    value = F.col("vocabulary") * F.abs(F.col("empty") - F.col("other_empty")) + F.coalesce("sum", F.lit(0))
    pairs = pairs.join(sums, ["lang", "number", "other"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))

    terms = rows.join(by_term, ["lang", "term"]).withColumn("value", F.col("frequency") - frequency("in_lang", "lang_total"))
    terms = terms.filter("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).filter(F.col("rank") <= top))


def document_source_divergence(spark, sf_dir: str) -> DataFrame:
    """How the sources of all documents differ within each language."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
