"""Language identification of whole texts, with spans for mixed-language text.

Each word gets a score for every learned language from its character n-grams.
The scripts of its letters narrow the languages that it may belong to.  A
Viterbi pass over the words of a text, with a penalty for switching language,
then labels spans; the text's language is the one whose spans hold most letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .subwords import BUCKETS, bounded_sample, folded, grams, held_out
from .textbytes import map_slices, word_bounds, words

SIZES = (3, 4)
#: Documents that the model learns from, at most.
TRAINING_DOCUMENTS = 20_000
#: Cost of changing the language between two words, in nats.
SWITCH = 12.0
#: First code point of each range of letters, and its script (0: none of these).
SCRIPTS = (
    (0x0000, 0), (0x0041, 1), (0x0250, 0), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0700, 0),
    (0x0900, 7), (0x0980, 8), (0x0E00, 9), (0x0E80, 0), (0x10A0, 10), (0x1100, 11), (0x1200, 12), (0x1380, 0),
    (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 13), (0x3100, 0), (0x3400, 14), (0xA000, 0), (0xAC00, 11), (0xD7B0, 0),
)
_FIRST = np.array([x for x, _ in SCRIPTS])
_SCRIPT = np.array([x for _, x in SCRIPTS])
_LETTERS = np.arange(256) != 0x20


@dataclass
class LanguageModel:
    """``scores``: a row of log-likelihoods per n-gram bucket; ``scripts``: bits of the scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def script_bits(data: np.ndarray) -> np.ndarray:
    """For each byte, the bit of the script of the letter that begins there (0: none)."""
    bits = np.where((data >= 0x61) & (data < 0x7B), 2, 0).astype(np.uint32)
    lead = np.flatnonzero((data >= 0xC2) & (data < 0xF0))
    if len(lead):
        follow = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.int64) & 0x3F
        two = data[lead] < 0xE0
        point = np.where(two, (data[lead] & 0x1F).astype(np.int64) << 6 | follow[lead + 1], (data[lead] & 0x0F).astype(np.int64) << 12 | follow[lead + 1] << 6 | follow[lead + 2])
        script = _SCRIPT[np.searchsorted(_FIRST, point, "right") - 1]
        bits[lead] = np.where(script > 0, 1 << script, 0)
    return bits


def _counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Counts of n-gram buckets and, behind them, of scripts in each language of a batch."""
    out = []
    langs = batch.column("lang").to_pylist()
    for lang in sorted(set(langs)):
        data, _ = folded(batch.filter(pa.array([x == lang for x in langs])).column("text"))
        n = np.zeros(BUCKETS + 32, np.int64)
        for _, bucket in grams(data, SIZES):
            n[:BUCKETS] += np.bincount(bucket, minlength=BUCKETS)
        bits = script_bits(data)
        for s in range(1, 16):
            n[BUCKETS + s] = np.count_nonzero(bits == 1 << s)
        at = np.flatnonzero(n)
        out.append(pa.table({"lang": [lang] * len(at), "bucket": at, "n": n[at]}))
    return pa.concat_tables(out).combine_chunks().to_batches()[0] if out and sum(map(len, out)) else pa.RecordBatch.from_pydict({"lang": [], "bucket": [], "n": []}, pa.schema([("lang", pa.string()), ("bucket", pa.int64()), ("n", pa.int64())]))


def learn_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """A model from rows with ``doc_id``, ``text`` and ``lang``; at most about ``documents`` of them are read into it.

    Spark counts the n-grams; only the counts (n-gram buckets times languages) reach the driver."""
    rows = bounded_sample(labelled.select("doc_id", "text", "lang").dropna(), "doc_id", documents)
    found = map_slices(rows, _counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((BUCKETS + 32, len(languages)))
    table[found["bucket"], np.searchsorted(languages, found["lang"]) if languages else []] = found["n"]
    share = table[:BUCKETS] + 0.5
    share = np.log(share / share.sum(axis=0))
    letters = table[BUCKETS:]
    used = letters >= 0.05 * np.maximum(letters.sum(axis=0), 1)
    scripts = (used * (1 << np.arange(32))[:, None]).sum(axis=0).astype(np.uint32)
    return LanguageModel(languages, (share - share.mean(axis=1, keepdims=True)).astype(np.float32), scripts)


def _gathered(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some words with a blank before each and behind the last, and where each word begins there."""
    at = np.cumsum(length + 1) - length
    out = np.full(int(length.sum()) + len(length) + 1, 0x20, np.uint8)
    into = np.repeat(at - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
    out[into] = data[into + np.repeat(start - at, length)]
    return out, at


def word_scores(data: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and length of every word, and its score in each language.  Each distinct word is scored once."""
    start, end, code = words(data, _LETTERS)
    _, one, which = np.unique(code, return_index=True, return_inverse=True)
    part, at = _gathered(data, start[one], (end - start)[one])
    score = np.zeros((len(one), len(model.languages)), np.float32)
    if not len(one):
        return start, end - start, score
    for where, bucket in grams(part, SIZES):
        # the n-grams of a word begin from the blank before it on
        first = np.searchsorted(where, at - 1)
        some = np.flatnonzero(np.diff(np.append(first, len(where))))
        if len(some):
            score[some] += np.add.reduceat(model.scores.take(bucket, axis=0), first[some], axis=0)
    bits = np.bitwise_or.reduceat(script_bits(part), at)
    fits = (bits[:, None] & model.scripts[None, :]) != 0
    score[~fits & fits.any(axis=1, keepdims=True)] -= 1e4
    return start, end - start, score[which]


def best_labels(scores: np.ndarray, bounds: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The labelling of each text's words with the highest sum of scores less the switching penalties.

    The texts are stepped through side by side, the longest first: the words at step t of all texts lie together."""
    n = np.diff(bounds)
    order = np.argsort(-n, kind="stable")
    rank = np.empty(len(n), np.int64)
    rank[order] = np.arange(len(n))
    longest = int(n.max(initial=0))
    alive = np.searchsorted(-n[order], -np.arange(longest + 1), "left")  # texts with more than t words
    base = np.concatenate([[0], np.cumsum(alive)])
    place = base[np.arange(len(scores)) - np.repeat(bounds[:-1], n)] + np.repeat(rank, n)
    steps = np.empty(scores.shape[::-1], np.float32)
    steps[:, place] = scores.T
    switched = np.empty(steps.shape, bool)
    source = np.empty(len(scores), np.uint8)
    last = np.zeros(len(n), np.uint8)
    best = np.zeros((scores.shape[1], len(n)), np.float32)
    for t in range(longest):
        a, b, v = base[t], base[t + 1], best[:, : alive[t]]
        source[a:b] = v.argmax(axis=0)
        other = v.max(axis=0)
        v -= other  # only differences count; sums stay small
        np.less(v, -switch, out=switched[:, a:b])
        np.maximum(v, -switch, out=v)
        v += steps[:, a:b]
        if alive[t + 1] < alive[t]:
            last[alive[t + 1] : alive[t]] = v[:, alive[t + 1] :].argmax(axis=0)
    label = np.empty(len(scores), np.uint8)
    for t in range(longest - 1, -1, -1):
        a, b, now = base[t], base[t + 1], last[: alive[t]]
        label[a:b] = now
        change = switched[now, np.arange(a, b)]
        np.copyto(now, source[a:b], where=change)
    return label[place]


def _predict(model: LanguageModel, batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = folded(batch.column("text"))
    count, k = batch.num_rows, len(model.languages)
    lang, score, spans = ["und"] * count, np.zeros(count), np.zeros(count, np.int32)
    if k:
        start, length, scores = word_scores(data, model)
        bounds = word_bounds(start, offsets)
        label = best_labels(scores, bounds)
        text = np.repeat(np.arange(count), np.diff(bounds))
        letters = np.bincount(text * k + label, weights=length, minlength=count * k).reshape(count, k)
        change = np.ones(len(label), np.int64)
        change[1:] = (label[1:] != label[:-1]) | (text[1:] != text[:-1])
        spans = np.bincount(text, weights=change, minlength=count).astype(np.int32)
        best = letters.argmax(axis=1)
        score = letters[np.arange(count), best] / np.maximum(letters.sum(axis=1), 1)
        seen = np.add.reduceat(np.concatenate([(data >= 0x61) & (data < 0x7B), [False]]).astype(np.int64), offsets[:-1]) > 0 if count else []
        for i in range(count):
            # letters outside ASCII are rare enough alone to be looked up one by one
            if seen[i] or (bounds[i + 1] > bounds[i] and any(map(str.isalpha, batch.column("text")[i].as_py()))):
                lang[i] = model.languages[best[i]]
            else:
                score[i], spans[i] = 0, 0
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(spans)], ["doc_id", "lang_pred", "score", "spans"])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (share of the letters in spans of that language) and ``spans`` (their number) of each row.

    ``und`` with score 0 marks a null text, a text without a letter, and every text when the model knows no language.  Repeated rows are scored alike; an empty table gives an empty result; other columns are ignored."""
    kind = dict(documents.dtypes)["doc_id"]
    return map_slices(documents.select("doc_id", "text"), lambda b: _predict(model, b), f"doc_id {kind}, lang_pred string, score double, spans int")


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled documents."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(documents.filter(~held_out("doc_id")))
    return identify(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "spans")
