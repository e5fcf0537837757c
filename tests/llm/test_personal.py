"""All addresses and numbers here are made up for the tests."""

import random
import re

import numpy as np

from ledgerline.llm import personal as P
from ledgerline.llm.fields import Field, Graph, marginals

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force(text):
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            ok = {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255, "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if ok[kind]:
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    parts = ["a", "é", "@", "@x", ".", "..", "1", "12", "255", "256", "007", "4111 1111-1111 1111", "411111111111", "+", "+1 ", "(2)", " ", "-", "--", "\n", "b.c", "%", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert P.patterns(text)[0] == brute_force(text), text


def test_long_runs_take_linear_time():
    for text in ("x" * 3_000_000 + "@", "1" * 3_000_000, "1." * 500_000, "a@" * 500_000, "+1" + " " * 2_000_000, "a@b.c " * 50_000):
        P.patterns(text)
        P.tokens_of(text)


def _corpus(rng, n):
    words = "the of and to in on for with at by from call write server paid".split()
    make = {
        "email": lambda: f"{rng.choice('abcdef')}{rng.choice(words)}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
        "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "phone": lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(10_000):04}",
        "": lambda: rng.choice(["2.0", "1999", "3", "40%", "12:30", "v1.2", "7,5"]),
    }
    for _ in range(n):
        text = [rng.choice(words) for _ in range(40)]
        found = [(rng.choice(list(make)), rng.randrange(40)) for _ in range(3)]
        for kind, at in found:
            text[at] = make[kind]()
        yield " ".join(text)


def test_field_finds_what_patterns_do_and_more(spark, docs):
    rng = random.Random(6)
    field = P.learn_personal(docs(list(_corpus(rng, 600))))
    right = total = wrong = 0
    for text in _corpus(rng, 200):  # texts that the field has not seen, and without help of the patterns
        tokens = P.tokens_of(text)
        label = marginals(field, P.graph_of([tokens]))[0].argmax(axis=1) if tokens.spans else []
        known = np.array(P._known(tokens, *P.patterns(text)))
        right += int((label == known)[known > 0].sum())
        total += int((known > 0).sum())
        wrong += int((np.array(label)[known == 0] > 0).sum())
    assert right >= 0.95 * total > 0 and wrong <= 0.02 * total

    repeated = "call +1 (377) 555-0271 or write to the server by noon and then 555-0271 from the office"
    found = {r.doc_id: [(s.kind, s.plain) for s in r.spans] for r in P.find_personal(docs([repeated, "", "server 300.20.30.40 paid 40% in 1999"]), field).collect()}
    assert found[0] == [("phone", True), ("phone", False)]
    assert found[2] == [("ip", False)]


def test_distant_tokens_decide_together():
    tokens = P.tokens_of("ring +13775550271 today and tomorrow at the office 377.555.0271")
    assert tokens.links == [(0, 1, 2)]
    field = P.prior()
    field.unary[tokens.features[0][1], 4] = 5  # only the first notation is known
    chance = marginals(field, P.graph_of([tokens]))[0][:, 4]
    tokens.links = []
    alone = marginals(field, P.graph_of([tokens]))[0][:, 4]
    assert alone[1] == 0.2 and chance[1] > 0.5


def test_message_passing_is_exact_on_a_tree():
    rng = np.random.default_rng(3)
    field = Field(rng.normal(size=(6, 3)), rng.normal(size=(2, 3, 3)))
    graph = Graph(rng.integers(0, 6, (4, 2)), np.array([0, 1, 3]), np.array([1, 2, 1]), np.array([0, 1, 1]))
    node, pair = np.zeros((4, 3)), np.zeros((3, 3, 3))
    for labels in np.ndindex(3, 3, 3, 3):
        weight = sum(field.unary[f, y] for y, fs in zip(labels, graph.features) for f in fs)
        weight = np.exp(weight + sum(field.pairs[k, labels[a], labels[b]] for a, b, k in zip(graph.a, graph.b, graph.kind)))
        node[range(4), labels] += weight
        for e, (a, b) in enumerate(zip(graph.a, graph.b)):
            pair[e, labels[a], labels[b]] += weight
    found, pairs = marginals(field, graph)
    assert np.allclose(found, node / node.sum(axis=1, keepdims=True), atol=1e-4)
    assert np.allclose(pairs, pair / pair.sum(axis=(1, 2), keepdims=True), atol=1e-4)


def test_odd_rows(spark, docs, odd):
    field = P.learn_personal(odd)
    rows = P.find_personal(odd, field).collect()
    assert len(rows) == odd.count() and not any(s.plain for r in rows for s in r.spans)
    assert P.find_personal(docs([None, "", "x"]).limit(0), P.prior()).count() == 0
    twice = P.find_personal(docs([(None, "a.b@c.de"), (None, "a.b@c.de")]), field).collect()
    assert [[tuple(s) for s in r.spans] for r in twice] == [[("email", 0, 8, True)]] * 2
