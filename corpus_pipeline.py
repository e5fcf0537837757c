"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as a table with the columns of
``documents``, and is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.mixing import mix_sources, tempered_weights
from ledgerline.llm.packing import VOCABULARY, pack
from ledgerline.llm.simhash import near_duplicates
from ledgerline.llm.substrings import remove_repeats
from ledgerline.llm.subwords import held_out
from ledgerline.llm.toxicity import learn_toxicity, score_toxicity
from ledgerline.storage import materialize


ROW = "row_in_stage"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row, as ids can be null or repeated: the file it lies in and its place there.

    A table that isn't read from files is written first."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn(ROW, place)
    except AnalysisException:
        return materialize(docs, "numbered").withColumn(ROW, place)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = learn_toxicity(docs, labels.filter(~held_out("doc_id")))
    rows = _numbered(docs)
    scores = score_toxicity(rows.select(F.col(ROW).alias("doc_id"), "text"), model)
    toxic = materialize(scores.filter("predicted = 1").select(F.col("doc_id").alias(ROW)), "toxic")
    return rows.join(toxic, ROW, "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest id, of equal ids the first."""
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.struct("doc_id", ROW).alias("doc_id"), "text"))
    kept = materialize(groups.filter("doc_id = component_id").select(f"doc_id.{ROW}"), "kept")
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents of nothing else go."""
    cut = remove_repeats(docs).filter("n_removed < n_words or n_words = 0")
    columns = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars"))}
    return cut.select(*(columns.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return mix_sources(docs, tempered_weights(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the documents' tokens lie in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
