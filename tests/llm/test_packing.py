import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import tokens
from ledgerline.llm.cutting import cutting_patterns
from ledgerline.llm.packing import VOCABULARY, pack
from ledgerline.llm.tokens import WordTokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def plain():
    t = Tokenizer.from_file(PATH)
    return lambda text: t.encode(text or "", add_special_tokens=False).ids + [1]


def ids_of(tokens, texts):
    ids, bounds = tokens.encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]


MIXED = ["Don't it's 'tis l'eau,", "ΣΑΣ Σ. İX", "a b c\x85d é ́x", "x.,'y 3.14 (a). A.b-C É.́ K.", "naïve*** 漢字!! É.", "No <|endoftext|>. <|ENDOFTEXT|> x<|startoftext|>y"]


def test_words_encode_like_whole_texts(plain, odd):
    texts = [r.text for r in odd.collect()] + MIXED
    own = WordTokens(PATH)
    for some in (texts, texts[:-1], texts):  # with and without names of special tokens
        assert ids_of(own, some) == [plain(t)[:-1] for t in some]
    literal = Tokenizer.from_file(PATH)
    literal.encode_special_tokens = True
    assert ids_of(WordTokens(PATH, literal=True), MIXED) == [literal.encode(t, add_special_tokens=False).ids for t in MIXED]


def test_forgotten_words_are_encoded_anew(plain, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 20)
    own, rng = WordTokens(PATH), random.Random(1)
    for _ in range(30):
        texts = [" ".join(f"{rng.choice('abc')}{rng.choice('xyz')}{rng.choice('uvw')}," for _ in range(9)), "always"]
        assert ids_of(own, texts) == [plain(t)[:-1] for t in texts]
        assert len(own.code) <= 20


@pytest.mark.parametrize("n", [0, 1, 60])
def test_every_id_lies_in_one_place(docs, odd, plain, n):
    rng = random.Random(n)
    texts = ([r.text for r in odd.collect()] if n > 1 else []) + ["word " * rng.choice([3, 700, 1500, 1500, 5000, rng.randrange(2200)]) for _ in range(n)]
    rows = [(i, t) for i, t in enumerate(texts)] + ([(1, texts[1])] if n > 1 else [])
    got = pack(docs(rows), PATH).collect()
    ids = {i: plain(t) for i, t in rows}
    covered = {i: np.zeros(len(x), int) for i, x in ids.items()}
    room = {}
    for r in got:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        covered[r.doc_id][r.start : r.start + r.length] += 1
        room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all((c == [i for i, _ in rows].count(k)).all() for k, c in covered.items())
    padding = 0
    for parts in room.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding <= 0.01 * sum(len(ids[i]) for i, _ in rows)


def test_patterns_reach_a_known_optimum():
    """The demand is made of sequences without a gap, so it needs no more sequences than its sum fills."""
    whole = [(300, 700, 1048), (100, 450, 1498), (648, 700, 700), (1024, 1024), (100, 900, 1048)]
    pieces = [x for k, p in enumerate(whole) for x in p * (200 + 37 * k)]
    sizes, demand = np.unique(pieces, return_counts=True)
    used = cutting_patterns(sizes, demand.astype(float), 2048)
    placed = sum(c * n for c, n in used)
    assert all(c @ sizes <= 2048 for c, _ in used) and (placed <= demand).all()
    assert (demand - placed).sum() <= 21 * len(sizes)
    assert sum(n for _, n in used) <= 1.01 * sum(pieces) / 2048
