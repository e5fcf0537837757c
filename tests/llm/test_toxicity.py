import os
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerline.llm import toxicity as T
from ledgerline.llm.subwords import BUCKETS, folded, grams, held_out


def plain_score(text, model):
    """The highest average weight of the n-grams of some 32 distinct words in a row."""
    words = list(dict.fromkeys("".join(c if c.isalpha() or ord(c) > 127 else " " for c in (text or "").lower()).split()))
    parts = [words[i : i + 32] for i in range(0, max(len(words), 1), 32)]
    if len(parts) > 1 and len(parts[-1]) < 16:
        parts[-2:] = [parts[-2] + parts[-1]]
    best = -np.inf
    for part in parts:
        weights = [w for word in part for _, buckets in grams(folded(pa.array([f" {word}"]))[0], T.SIZES) for w in model.weight[buckets].tolist()]
        best = max(best, sum(weights) / max(len(weights), 1) + model.bias)
    return 1 / (1 + np.exp(-best))


def test_scores_equal_plain_ones(docs):
    rng = np.random.default_rng(2)
    model = T.ToxicityModel(rng.normal(0, 5, BUCKETS).astype(np.float32), -0.3)
    many = lambda n: " ".join(f"{a}{b}x," for a, b in rng.choice(list("abcdefghijklmnop"), (n, 2)))
    texts = ["One word and one WORD more", "été déjà vu, naïve!", "a bc def ghij", None, "", "12 !", "same same same", "x" * 5_000, many(40), many(60), many(900)]
    for some in (texts, texts[::-1]):  # a text's score does not depend on its neighbours
        got = {r.doc_id: r for r in T.score_toxicity(docs(some).coalesce(1), model).collect()}
        for i, text in enumerate(some):
            assert abs(got[i].score - plain_score(text, model)) < 1e-5 and got[i].predicted == (got[i].score >= 0.5)
    assert T.score_toxicity(docs(texts).limit(0), model).count() == 0


def test_misspelt_words_and_held_out_documents(spark, docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = T.learn_toxicity(table, labels.filter(~held_out("doc_id")))
    rows = T.score_toxicity(table.filter(held_out("doc_id")), model).join(labels, "doc_id").collect()
    flagged, all_ = Counter(r.toxic for r in rows if r.predicted), Counter(r.toxic for r in rows)
    print(flagged, all_)
    assert flagged[1] >= 0.6 * all_[1] and flagged[0] <= 0.02 * all_[0]


def test_labels_of_one_kind(spark, docs):
    table = docs(["a b", "c d"])
    for label in (0, 1):
        known = spark.createDataFrame([(0, label), (1, label), (1, label), (2, None)], "doc_id long, toxic int")
        assert {r.predicted for r in T.score_toxicity(table, T.learn_toxicity(table, known)).collect()} == {label}
