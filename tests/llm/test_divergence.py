import random
import re
from collections import Counter, defaultdict

from ledgerline.llm.divergence import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, top):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
        counts[lang or "", source or ""].update(words)
        seen[lang or ""].update(words.keys())
    out = set()
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= least]
        own = {s: c for (x, s), c in counts.items() if x == lang}
        own[None] = sum(own.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept} for s, c in own.items()}
        for s in own.keys() - {None}:
            pairs = [(-sum(abs(share[s][t] - share[h][t]) for t in kept), h) for h in own if h not in (s, None)]
            terms = [(share[None][t] - share[s][t], t) for t in kept if own[s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        source = rng.choice(["a", "a", "a", "b", "c", None])
        words = [rng.choice(["Der", "die", "Été", "ß", "x1y", "漢字", f"w{'abcdefgh'[rng.randrange(8)]}", source or "none"]) for _ in range(rng.randrange(30))]
        rows.append((rng.choice(["de", "fr", None]), source, " ".join(words)))
    rows += [("xx", "rare", "once"), ("xx", "other", None), ("de", "empty", ""), ("de", "a", "Die " * 50_000), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 0, "clash") for r in rows], "lang string, source string, text string, count long, term string")
    for top in (3, 50):
        found = [tuple(r) for r in source_divergence(table, least=20, top=top).collect()]
        assert len(found) == len(set(found)) and set(found) == brute_force(rows, 20, top)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert source_divergence(empty).count() == 0
