import itertools
import os
import random

import numpy as np

from ledgerline.llm import language as L
from ledgerline.llm.subwords import held_out

WORDS = {"aa": "bada gado luma sona dilo", "bb": "krst vlkn prsk drzt mlhv", "cc": "жило было поле море небо"}


def mixed(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def learned(spark, rng):
    rows = [(i, mixed(rng, lang, 30), lang) for i, lang in enumerate(list(WORDS) * 20)]
    return L.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_best_labels_equal_a_search_of_all_labellings():
    rng = np.random.default_rng(8)
    sizes = [0, 1, 5, 3, 6, 0, 2]
    bounds, scores = np.cumsum([0, *sizes]), rng.normal(0, 3, (sum(sizes), 3)).astype(np.float32)
    for switch in (0.5, 2.0, 100.0):
        found = L.best_labels(scores, bounds, switch)
        worth = lambda own, labels: sum(own[range(len(labels)), labels]) - switch * sum(a != b for a, b in zip(labels, labels[1:]))
        for a, b in zip(bounds[:-1], bounds[1:]):
            best = max(worth(scores[a:b], labels) for labels in itertools.product(range(3), repeat=b - a))
            assert abs(worth(scores[a:b], found[a:b].tolist()) - best) < 1e-4


def test_mixed_text_has_spans_and_odd_texts_a_defined_result(spark, docs, odd):
    rng = random.Random(4)
    model = learned(spark, rng)
    texts = [mixed(rng, "aa", 30) + " " + mixed(rng, "bb", 60), mixed(rng, "cc", 5), None, "", "12 + 7", mixed(rng, "bb", 200_000)]
    got = {r.doc_id: tuple(r)[1:] for r in L.identify(docs(texts), model).collect()}
    assert got[0][0] == "bb" and 0.5 < got[0][1] < 0.8 and got[0][2] == 2
    assert got[1][0] == "cc" and got[5] == ("bb", 1.0, 1)
    assert got[2] == got[3] == got[4] == ("und", 0.0, 0)
    assert L.identify(odd, model).count() == odd.count()
    assert L.identify(odd.limit(0), model).count() == 0
    nothing = L.learn_languages(odd.limit(0))
    assert {r.lang_pred for r in L.identify(odd, nothing).collect()} == {"und"}


def test_held_out_accuracy(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = L.learn_languages(table.filter(~held_out("doc_id")))
    rows = L.identify(table.filter(held_out("doc_id")), model).join(table.select("doc_id", "lang"), "doc_id").filter("lang is not null and lang_pred <> 'und'").collect()
    assert rows and sum(r.lang == r.lang_pred for r in rows) >= 0.99 * len(rows)
