import os

import numpy as np
import pyarrow as pa

import corpus_pipeline
from ledgerline.llm.subwords import BUCKETS, folded, grams
from ledgerline.llm.toxicity import SIZES, ToxicityModel


def test_stages_keep_their_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.simpleString() == docs.schema.simpleString()
        docs = spark.createDataFrame(after.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0 and sizes[4] > 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    per_row = last.groupBy("doc_id", "start", "length").count().groupBy("doc_id").agg({"count": "min"})
    assert per_row.count() == docs.select("doc_id").distinct().count()


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, docs, monkeypatch):
    # made-up texts: two pairs of copies and three texts that occur once
    text = {k: " ".join(f"{k}{i * i % 97}" for i in range(60)) for k in "abcde"}
    table = docs([(None, text["a"]), (None, text["b"]), (7, text["c"]), (7, text["d"]), (8, text["d"]), (9, text["c"]), (None, text["e"])])
    kept = corpus_pipeline.without_near_duplicates(spark, table, "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted((text[k], 7 if k in "cd" else 0) for k in "abcde")

    weight = np.zeros(BUCKETS, np.float32)
    weight[next(iter(grams(folded(pa.array(["rotten"]))[0], SIZES)))[1]] = 1e3
    monkeypatch.setattr(corpus_pipeline, "learn_toxicity", lambda *_: ToxicityModel(weight, -1.0))
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    left = corpus_pipeline.without_toxic(spark, docs([(None, "rotten"), (None, "12 34"), (3, "rotten"), (3, "56 78")]), folder).collect()
    assert sorted((r.text, r.doc_id) for r in left) == [("12 34", None), ("56 78", 3)]
