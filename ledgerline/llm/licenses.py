"""License notices found by template markup.

A template is the wording of a notice with optional regions, ``[like this]``,
and replaceable ones, ``{3}`` for up to three words of any kind.  It compiles to
an automaton over words; a text holds the notice where the automaton accepts,
that is where all mandatory words match exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .textbytes import buffer_of, literal_hash, map_slices, word_bounds, words

#: Plain wordings, and the license that each stands for.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Usual notices and grants of public licenses.
TEMPLATES = {
    "mit": (
        "[released] [licensed] [distributed] under the [terms of the] mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files {4} to deal in {4} without restriction",
    ),
    "apache-2": ("licensed under the apache license version 2 [0]",),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted [provided that the following conditions are met]",),
    "gpl-2": ("[this {2} is] [licensed] under the [terms of the] gnu general public license [as published by the free software foundation either] version 2 [or any later version] [of the license or at your option any later version]",),
    "gpl-3": ("[this {2} is] [licensed] under the [terms of the] gnu general public license [as published by the free software foundation either] version 3 [or any later version] [of the license or at your option any later version]",),
    "cc-by": ("licensed under [a] [the] [creative commons] cc by 4 [0]", "licensed under a creative commons attribution 4 0 international license"),
    "cc-by-nc": ("[licensed] under cc by nc [4] [0]", "licensed under a creative commons attribution noncommercial 4 0 international license"),
}

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass(frozen=True)
class Automaton:
    """``steps[s]``: the word that leads from state s on (0: any word).  ``skips[s]``: states reached from s without a word."""

    label: str
    steps: tuple[int, ...]
    skips: tuple[tuple[int, ...], ...]

    def reached(self, states: set[int]) -> set[int]:
        more = set(states)
        while states:
            states = {t for s in states if s < len(self.steps) for t in self.skips[s]} - more
            more |= states
        return more

    def accepts(self, codes: list[int], at: int) -> int:
        """How many words from ``at`` on the longest match takes; 0 if there is none."""
        now, longest, n = self.reached({0}), 0, 0
        while now and at + n < len(codes):
            now = self.reached({s + 1 for s in now if s < len(self.steps) and self.steps[s] in (0, codes[at + n])})
            n += 1
            if len(self.steps) in now:
                longest = n
        return longest


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of a template; optional regions may hold replaceable ones but no other optional region."""
    steps, skips, opened = [], [], None
    for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        if token == "[":
            opened = len(steps)
        elif token == "]":
            skips[opened].append(len(steps))
        elif token[0] == "{":
            for _ in range(int(token[1:-1])):
                steps.append(0)
                skips.append([len(steps)])
        else:
            steps.append(int(literal_hash(token)))
            skips.append([])
    return Automaton(label, tuple(steps), tuple(map(tuple, skips)))


def find_notices(batch: pa.RecordBatch, phrases: dict[str, str], automata: list[Automaton]) -> pa.RecordBatch:
    data, offsets = buffer_of(batch.column("text"))
    start, _, code = words(_FOLD[data], _WORD)
    bounds = word_bounds(start, offsets)
    text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    n_base, base, labels, score = np.zeros(batch.num_rows, np.int64), {}, {}, np.zeros(batch.num_rows)
    first, last = np.full(batch.num_rows, np.iinfo(np.int64).max), np.full(batch.num_rows, -1)
    for phrase, label in phrases.items():
        wanted = [literal_hash(w) for w in phrase.split()]
        at = np.flatnonzero(code == wanted[0])
        at = at[at + len(wanted) <= len(code)]
        for k, w in enumerate(wanted[1:], 1):
            at = at[(code[at + k] == w) & (text[at + k] == text[at])]
        np.add.at(n_base, text[at], 1)
        np.minimum.at(first, text[at], at - bounds[text[at]])
        np.maximum.at(last, text[at], at - bounds[text[at]])
        score[text[at]] = 1
        for i in set(text[at].tolist()):
            base.setdefault(i, set()).add(label)
    for a in automata:
        # a text without one of the mandatory words can't hold the notice
        entry = a.reached({0})
        free = {s for s, to in enumerate(a.skips) for end in to for s in range(s, end)}
        needed = [np.uint64(w) for s, w in enumerate(a.steps) if w and s not in free]
        rarest = min((np.flatnonzero(code == w) for w in set(needed)), key=len)
        for i in np.unique(text[rarest]).tolist():
            own = code[bounds[i] : bounds[i + 1]]
            starts = np.flatnonzero(np.isin(own, np.array([a.steps[s] for s in entry], np.uint64)))
            codes = own.tolist() if len(starts) else []
            taken = max((a.accepts(codes, at) for at in starts.tolist()), default=0)
            if taken:
                labels.setdefault(i, set()).add(a.label)
                score[i] = max(score[i], 0.5 + 0.5 * min(1.0, taken / len(a.steps)))
    some = n_base > 0
    joined = lambda found: pa.array([",".join(sorted(found.get(i, ()))) for i in range(batch.num_rows)], pa.string())
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(n_base), pa.array(first, mask=~some), pa.array(last, mask=~some), joined(base), joined({i: base.get(i, set()) | labels.get(i, set()) for i in {*base, *labels}}), pa.array(score)],
        ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
    )


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """License notices of each row's text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the plain ``phrases``: number of places, first and last place in words from 0 (null if none), and their licenses.  ``labels`` adds what the templates accept; ``score`` is 1 for a plain phrase, else 0.5 for the mandatory wording and more for optional regions (0: no notice).  Null texts count as empty; repeated rows are scanned alike; other columns are ignored."""
    automata = [compile_template(label, t) for label, all_ in templates.items() for t in all_]
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_slices(documents.select("doc_id", "text"), lambda b: find_notices(b, phrases, automata), schema)


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
