import re

from ledgerline.llm.licenses import PHRASES, compile_template, scan_licenses
from ledgerline.llm.textbytes import literal_hash


def brute(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for p, label in PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    return len(w), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({x for _, x in at}))


def test_phrases_match_a_plain_scan(docs, odd):
    texts = [r.text for r in odd.collect()] + ["Released under the MIT License. CC BY-NC", "x under the mit", "license y", "cc by nc cc-by-nc", "Licensed under the Apache License, Version 2.0."]
    for r in scan_licenses(docs(texts)).collect():
        assert tuple(r)[1:6] == brute(texts[r.doc_id]), r


def test_templates(docs):
    texts = ["This work is licensed under the GNU General Public License, version 3.", "under the GNU general license version 3", "GNU General Public License version 3", "no notice here"]
    got = {r.doc_id: r for r in scan_licenses(docs(texts)).collect()}
    assert [got[i].labels for i in range(4)] == ["gpl-3", "", "", ""]
    assert 0 < got[0].score <= 1 and got[1].score == got[3].score == 0


def test_optional_and_replaceable_regions():
    a = compile_template("x", "one [two {2}] three")
    took = lambda text: a.accepts([int(literal_hash(w)) for w in text.split()], 0)
    assert [took(t) for t in ("one three", "one two three", "one two a b three", "one two a b c three", "one a three", "two three")] == [2, 3, 5, 0, 0, 0]


def test_empty_table(docs):
    assert scan_licenses(docs([])).count() == 0
