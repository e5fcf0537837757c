"""Personal data in texts: patterns first, then a skip-chain random field.

Patterns with checks find well-formed e-mail addresses, IP addresses, card and
phone numbers.  The same things also occur mistyped or in another notation.  A
conditional random field labels all tokens with a digit or an at sign: neighbours
are linked, and so are distant tokens that are equal or end in the same digits, so
what is clear in one place settles the others in that document.

The field learns from the patterns' own finds.  What looks like a find but fails
its check counts as unknown in training, neither as personal data nor as other text.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fields import Field, Graph, marginals, train
from .subwords import bounded_sample
from .textbytes import map_slices

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field learns from, at most, and tokens with a digit or an at sign that each may have there.
TRAINING_DOCUMENTS = 20_000
TRAINING_TOKENS = 200
#: Values that features are hashed to, and features of a token.
FEATURES = 1 << 12
SLOTS = 6
#: Digits of a card number and of a phone number, at most.
MOST_DIGITS = {2: 19, 3: 15}
#: Chance of a label from which a token counts as found.
SURE = 0.5
#: What equal and similar tokens add for equal labels where training has none of them.
LINKED = 2.0

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# a match can only begin where a run of digits does, so the look behind spares long runs further tries
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SOME = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    """Whether the last digit is right for the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    low = 0
    while at >= 0:
        local = text[max(low, end) : at]
        size = len(local) - len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if size else None
        if domain:
            end = domain.end()
            yield at - size, end
        low = at + 1
        at = text.find("@", max(low, end))


def patterns(text: str) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and what looks like it but fails a check; by place."""
    good: list[Span] = [(a, 0, b) for a, b in _emails(text)]
    bad: list[Span] = []
    for m in _IP.finditer(text):
        small = all(len(g.lstrip("0")) <= 3 and int(g.lstrip("0") or 0) <= 255 for g in m.groups())
        (good if small else bad).append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if len(digits) >= 12:
            (good if len(digits) <= MOST_DIGITS[2] and luhn(digits) else bad).append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        (good if 9 <= len(_DIGITS.sub("", m[0])) <= MOST_DIGITS[3] else bad).append((m.start(), 3, m.end()))
    return sorted(good), bad


def _bucket(kind: str, value: object) -> int:
    return zlib.crc32(f"{kind} {value}".encode("utf-8", "replace")) % FEATURES


def _features(text: str, start: int, end: int) -> tuple[int, ...]:
    """What a token looks like, and the words beside it.  Digits count by number, not by value."""
    token = text[start:end][:200]
    shape = re.sub(r"[0-9]+", lambda m: f"9{len(m[0])}", re.sub(r"[^\W\d_]+", "a", token.strip(".,;:!?\"'%$&*#|")))
    digits = len(_DIGITS.sub("", token))
    before, after = text[max(0, start - 40) : start].split()[-1:], text[end : end + 40].split()[:1]
    return (
        _bucket("", ""), _bucket("shape", shape), _bucket("digits", min(digits, 20)), _bucket("marks", re.sub(r"[\w]+", "", shape)[:8]),
        _bucket("before", _word(before)), _bucket("after", _word(after)),
    )


def _word(found: list[str]) -> str:
    return re.sub(r"[0-9]+", "9", found[0].lower().strip(".,;:!?()\"'")) if found else ""


def _key(token: str) -> str:
    """Equal for tokens that are to be linked: the last seven digits of a long number, else the folded text."""
    digits = _DIGITS.sub("", token)
    return digits[-7:] if len(digits) >= 7 and "@" not in token else token.lower().strip(".,;:!?()<>\"'")


@dataclass
class Tokens:
    """Tokens with a digit or an at sign of one text, and the links between them (from, to, kind)."""

    spans: list[tuple[int, int]]
    features: list[tuple[int, ...]]
    links: list[tuple[int, int, int]]


def tokens_of(text: str) -> Tokens:
    """Neighbours are linked (kind 0), and each token with the next equal (1) or similar (2) one, so links grow in line with the text."""
    spans = [m.span() for m in _TOKEN.finditer(text)]
    links, last = [], {}
    for i, (a, b) in enumerate(spans):
        if i and text[spans[i - 1][1] : a].isspace():
            links.append((i - 1, i, 0))
        token = text[a:b]
        key = _key(token)
        if len(key) >= 5:
            if key in last:
                j = last[key]
                links.append((j, i, 1 if text[slice(*spans[j])] == token else 2))
            last[key] = i
    return Tokens(spans, [_features(text, a, b) for a, b in spans], links)


def graph_of(texts: list[Tokens]) -> Graph:
    """The tokens of some texts as one graph."""
    begin = np.cumsum([0, *(len(t.spans) for t in texts)])
    links = [(a + at, b + at, kind) for t, at in zip(texts, begin) for a, b, kind in t.links]
    edges = np.array(links, np.int64).reshape(-1, 3)
    return Graph(np.array([f for t in texts for f in t.features], np.int64).reshape(-1, SLOTS), *edges.T)


def _known(tokens: Tokens, good: list[Span], bad: list[Span]) -> list[int]:
    """Labels for training: 0 other text, else one more than the kind; -1 where a check failed."""
    label = [0] * len(tokens.spans)
    starts = np.array([a for a, _ in tokens.spans])
    for spans, sure in ((bad, False), (good, True)):
        for a, kind, b in spans:
            first = max(0, int(np.searchsorted(starts, a, "right")) - 1)
            for i in range(first, int(np.searchsorted(starts, b))):
                if tokens.spans[i][1] > a:
                    label[i] = kind + 1 if sure else -1
    return label


def _examples(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for text in batch.column("text").to_pylist():
        tokens = tokens_of(text or "")
        if 0 < len(tokens.spans) <= TRAINING_TOKENS:
            rows.append((_known(tokens, *patterns(text)), [x for f in tokens.features for x in f], [x for link in tokens.links for x in link]))
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.list_(pa.int32())) for k in range(3)], ["known", "features", "links"])


def prior() -> Field:
    """Weights before training: linked tokens tend to have equal labels."""
    labels = len(KINDS) + 1
    pairs = np.zeros((3, labels, labels))
    pairs[1:] += LINKED * np.eye(labels)
    return Field(np.zeros((FEATURES, labels)), pairs)


def learn_personal(documents: DataFrame, most: int = TRAINING_DOCUMENTS) -> Field:
    """A field from the patterns' finds in about ``most`` of the documents."""
    rows = bounded_sample(documents.select("doc_id", "text"), "doc_id", most).select("text")
    found = map_slices(rows, _examples, "known array<int>, features array<int>, links array<int>").collect()
    if not found:
        return prior()
    texts = [Tokens([(0, 0)] * len(r.known), np.reshape(r.features, (-1, SLOTS)).tolist(), np.reshape(r.links, (-1, 3)).tolist()) for r in found]
    return train(graph_of(texts), np.concatenate([r.known for r in found]), prior())


def _merged(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Begins and ends of the stretches that sorted spans cover."""
    begins: list[int] = []
    ends: list[int] = []
    for a, _, b in spans:
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            begins.append(a)
            ends.append(b)
    return begins, ends


def _added(text: str, tokens: Tokens, label: np.ndarray, taken: list[Span]) -> list[Span]:
    """Spans of labelled tokens that touch nothing the patterns found.  Neighbouring parts of a card or phone number are one span."""
    runs: list[list[int]] = []
    for i in np.flatnonzero(label):
        kind = int(label[i]) - 1
        joined = runs and kind >= 2 and runs[-1][1] == kind and runs[-1][3] == i - 1 and text[runs[-1][2] : tokens.spans[i][0]].isspace()
        if joined and len(_DIGITS.sub("", text[runs[-1][0] : tokens.spans[i][1]])) <= MOST_DIGITS[kind]:
            runs[-1][2:] = [tokens.spans[i][1], i]
        else:
            runs.append([tokens.spans[i][0], kind, tokens.spans[i][1], i])
    out = []
    begins, ends = _merged(taken)
    for a, kind, b, _ in runs:
        piece = text[a:b]
        inner = re.search(r"[+(]*[^\W_]", piece)
        a, b = a + (inner.start() if inner else 0), b - len(re.search(r"[\W_]*\Z", piece)[0])
        near = bisect_right(ends, a)
        if a < b and (near == len(ends) or begins[near] >= b):
            out.append((a, kind, b))
    return out


def _find(field: Field, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [t or "" for t in batch.column("text").to_pylist()]
    some = [i for i, t in enumerate(texts) if _SOME.search(t)]
    tokens = [tokens_of(texts[i]) for i in some]
    graph = graph_of(tokens)
    spans: list[list[dict]] = [[] for _ in texts]
    if len(graph.features):
        chance = marginals(field, graph)[0]
        label = np.where(chance.max(axis=1) >= SURE, chance.argmax(axis=1), 0)
        at = 0
        for i, t in zip(some, tokens):
            plain = patterns(texts[i])[0]
            more = _added(texts[i], t, label[at : at + len(t.spans)], plain)
            at += len(t.spans)
            both = sorted([(*s, True) for s in plain] + [(*s, False) for s in more])
            spans[i] = [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, k, b, p in both]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])


def find_personal(documents: DataFrame, field: Field) -> DataFrame:
    """``doc_id`` and ``spans`` of each row: kind, start and end (in characters, the end exclusive) of personal data, by start.

    ``plain`` marks what the patterns found; the field adds the others.  Null and empty texts have no spans.  Texts of any length are read whole; equal texts have equal spans; an empty table gives an empty result; other columns are ignored."""
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, spans array<struct<kind: string, start: int, end: int, plain: boolean>>"
    return map_slices(documents.select("doc_id", "text"), lambda b: _find(field, b), schema)


def document_personal_data(spark, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain finds, and the places of all."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_personal(documents, learn_personal(documents))
    plain = F.filter("spans", lambda s: s["plain"])
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
