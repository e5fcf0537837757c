import hashlib
from collections import Counter

import pytest

from ledgerline.llm import fingerprints
from ledgerline.llm.fingerprints import compare_with_edits, fingerprint, with_successors


def runs(text):
    w = (text or "").encode().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_edits_and_likeness(spark, docs, odd):
    texts = [" ".join(f"w{(i * 31 + j * (1 + i % 3)) % 977}" for j in range(40 + 60 * i)) for i in range(12)]
    texts += [r.text for r in odd.collect()] + texts[3:5]
    got = {r.doc_id: r for r in compare_with_edits(docs([(3 * i, t) for i, t in enumerate(texts)])).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        t, after, r = t or "", texts[(i + 1) % len(texts)] or "", got[3 * i]
        edited = t[: len(t) - len(t) // 2] + after[: len(t) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, r.near_edited), (after, r.near_next)):
            a, b = runs(t), runs(other)
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.12)
    assert got[9].fingerprint == got[3 * (len(texts) - 2)].fingerprint


def test_equal_texts_have_equal_fingerprints(docs, odd):
    rows = {r.doc_id: r.fingerprint for r in fingerprint(odd).collect()}
    assert rows[0] == rows[1] == rows[2] == "" and rows[3] == rows[4] and len(rows[3]) == 512
    assert fingerprint(docs([])).count() == compare_with_edits(docs([])).count() == 0
    assert compare_with_edits(docs(["alone here"])).first().near_next == 1


def test_a_far_off_id_leaves_stretches_even(spark, docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "STRETCH", 50)
    ids = [-7, *range(1_000, 1_998), 10**12]
    rows = with_successors(docs([(i, f"text {i}") for i in ids])).collect()
    own = [r for r in rows if not r.extra]
    sizes = Counter(r.stretch for r in own)
    assert len(own) == len(ids) and len(sizes) == 20 and max(sizes.values()) <= 60
    # each stretch is followed by the first row of the next, the last by the very first
    last = {s: max(r.doc_id for r in own if r.stretch == s) for s in sizes}
    after = {r.stretch: r.doc_id for r in rows if r.extra}
    assert all(after[s] == ids[(ids.index(last[s]) + 1) % len(ids)] for s in sizes)
