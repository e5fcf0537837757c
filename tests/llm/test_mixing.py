from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ledgerline.llm.mixing import _inverted, mix_sources, tempered_weights


@pytest.fixture
def corpus(spark):
    rows = [(i, "abcdefghi" * (1 + i % 3), s) for s, n in (("big", 6000), ("small", 1500), (None, 900), ("unused", 50)) for i in range(n)]
    return spark.createDataFrame([(k, t, s, 1) for k, (_, t, s) in enumerate(rows)], "doc_id long, text string, source string, least int")


def test_shares_meet_the_weights(spark, corpus):
    weights = spark.createDataFrame([("big", 2.0), ("small", 1.0), (None, 1.0), ("absent", 5.0), ("unused", 0.0)], "key string, weight double")
    got = mix_sources(corpus, weights)
    assert got.columns == corpus.columns
    rows = got.collect()
    size = Counter()
    for r in rows:
        size[r.source] += len(r.text) + 1
    total = sum(size.values())
    assert {k: round(v / total, 1) for k, v in size.items()} == {"big": 0.5, "small": 0.2, None: 0.2} or all(abs(size[k] / total - w) < 0.03 for k, w in (("big", 0.5), ("small", 0.25), (None, 0.25)))
    assert Counter(rows) == Counter(mix_sources(corpus, weights).collect())
    ids = [r.doc_id for r in rows]
    assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.1


@pytest.mark.parametrize("rate", [0.0, 0.3, 2.5, 800.0])
def test_counts_are_poisson(rate):
    row = next(_inverted(iter([pd.DataFrame({"key": ["a"], "rate": [rate]})]))).iloc[0]
    counts = row["least"] + np.searchsorted(row["chances"], (np.arange(20_000) + 0.5) / 20_000)
    assert counts.mean() == pytest.approx(rate, rel=0.01) and counts.var() == pytest.approx(rate, rel=0.03)


def test_odd_rows(docs, odd):
    assert set(mix_sources(odd, tempered_weights(odd), growth=30).collect()) <= set(odd.collect())
    assert mix_sources(docs([]), tempered_weights(docs([]))).count() == 0
