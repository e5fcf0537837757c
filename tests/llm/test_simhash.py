import random

import numpy as np
import xxhash

from ledgerline.llm import simhash as S
from ledgerline.llm.components import connected_components


def brute_bits(text):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def brute_components(bits, distance=3):
    ids = list(bits)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if j < i and (bits[i] ^ bits[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_fingerprints_and_components(docs, odd):
    rng = random.Random(3)
    texts = [r.text for r in odd.collect()]
    for _ in range(6):
        words = [f"w{rng.randrange(5000)}" for _ in range(900)]
        for _ in range(5):
            edited = list(words)
            edited[rng.randrange(900)] = "changed"
            texts.append(" ".join(edited))
    got = {r.doc_id: r for r in S.near_duplicates(docs(texts)).collect()}
    bits = {i: brute_bits(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == bits
    assert {i: r.component_id for i, r in got.items()} == brute_components(bits)
    assert S.near_duplicates(docs([])).count() == 0


def around(rng, centres, each, span):
    values = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(*span), rng.randrange(5))) for _ in range(each)}
    return sorted(values)


def test_crowds_are_split_and_stay_linked(monkeypatch):
    monkeypatch.setattr(S, "CROWD", 16)
    values = around(random.Random(5), 1, 300, (0, 33))  # equal in the upper half but for one bit
    found = []
    S.link_crowd(np.array(values, np.uint64), 3, (0, 32), found)
    root = {v: v for v in values}
    for a, b in np.concatenate(found, axis=1).T.tolist():
        assert (a ^ b).bit_count() <= 3
        low, high = sorted((root[a], root[b]))
        root = {v: low if r == high else r for v, r in root.items()}
    assert root == brute_components({v: v for v in values})


def test_links_connect_all_close_fingerprints(spark):
    values = around(random.Random(6), 4, 90, (0, 64))
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    rows = spark.createDataFrame([(v,) for v in signed.values()], "bits long")
    got = {r.node: r.root for r in connected_components(S.near_links(rows)).collect()}
    classes = {}
    for v, root in brute_components({v: v for v in values}).items():
        classes.setdefault(root, set()).add(signed[v])
    for members in classes.values():
        assert {got.get(v, v) for v in members} == {min(members)}
