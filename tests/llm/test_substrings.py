import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import substrings as S


def brute(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = {}
    for k, w in enumerate(split):
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(window)}
        kept = [x for i, x in enumerate(w) if i not in gone]
        out[k] = (len(w), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest())
    return out


@pytest.fixture
def texts(odd):
    rng = random.Random(1)
    word = lambda: f"w{rng.randrange(3000)}"
    shared = [[word() for _ in range(n)] for n in (35, 36, 34, 90)]
    made = [r.text for r in odd.collect()] + ["a b " * 60, "same " * 35, "same " * 36]
    for i in range(30):
        own = [word() for _ in range(rng.randrange(120))]
        at = rng.randrange(len(own) + 1)
        made.append("  ".join(own[:at] + shared[i % 4] + own[at:]) + "\n")
    return made + made[20:23]


def test_removes_what_a_plain_count_finds(docs, texts):
    got = {r["row"].doc_id: r for r in S.remove_repeats(docs(texts)).collect()}
    assert {i: (r.n_words, r.n_removed, r.kept_sha256) for i, r in got.items()} == brute(texts, 35)
    for i, r in got.items():
        assert hashlib.sha256(b" ".join((r.text or "").encode().split())).hexdigest() == r.kept_sha256
        assert r.n_removed or r.text == texts[i]


def test_full_buckets_give_the_same(docs, texts, monkeypatch):
    monkeypatch.setattr(S, "BUCKET", 2)
    got = {r["row"].doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in S.remove_repeats(docs(texts), 20).collect()}
    assert got == brute(texts, 20)


def test_sliding_minimum():
    x = np.random.default_rng(0).integers(0, 99, 50)
    for width in (1, 2, 3, 8, 28):
        assert S.sliding_minimum(x, width).tolist() == [x[i : i + width].min() for i in range(len(x) - width + 1)]


def test_empty_table(docs):
    assert S.remove_repeats(docs([])).count() == 0


def test_windows_keep_their_places_where_full_buckets_are_left_out():
    words = np.random.default_rng(3).integers(0, 6, 400)
    texts = pa.array([" ".join(f"w{i}" for i in words)])
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([1]), texts], ["doc_id", "text_key", "text"])
    _, first, code, least = S._windows(texts, 8)
    for full in np.unique(least):
        runs = S._pack(8, np.array([full]), batch).to_pylist()
        got = [(r["first"] + i, c) for r in runs for i, c in enumerate(np.frombuffer(r["windows"], np.uint64).tolist())]
        assert got == list(zip(first[least != full].tolist(), code[least != full].tolist()))


def test_bucket_sizes_count_the_windows_of_long_runs():
    phrase = "one two three four five six "
    batch = pa.RecordBatch.from_arrays([pa.array([phrase * 500, phrase * 100])], ["text"])
    assert [r["n"] for r in S._sizes(35, batch).to_pylist()] == [3000 - 34 + 600 - 34]


def test_batches_of_a_bucket_are_searched_together(monkeypatch):
    words = np.random.default_rng(5).integers(0, 3, 300)
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([1]), pa.array([" ".join(f"w{i}" for i in words)])], ["doc_id", "text_key", "text"])
    rows = S._pack(8, np.zeros(0, np.uint64), batch).sort_by("bucket")
    found = lambda batches: sorted(tuple(r.values()) for b in S._repeated(8)(batches) for r in b.to_pylist())
    whole = found([rows])
    monkeypatch.setattr(S, "SORTED", 1)
    assert whole and found([rows.slice(i, 1) for i in range(rows.num_rows)]) == whole
