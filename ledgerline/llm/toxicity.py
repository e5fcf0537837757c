"""Toxicity scores from averaged subword embeddings and a linear softmax.

A passage is the average of the embeddings of its words' character n-grams, so an
unseen misspelling of a toxic word shares vectors with the word itself.  A text is
as toxic as its most toxic passage, so that one does not vanish in a long text.
Embeddings and softmax weights are trained together in numpy on a bounded sample of
labelled documents: first on whole texts, then on the passages that the model so far
finds most toxic.  Labelled documents left out of that set the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialize
from .subwords import BUCKETS, bounded_sample, folded, grams, held_out
from .textbytes import map_slices, mix, word_spans, words

SIZES = (3, 4, 5, 6)
DIMENSIONS = 8
#: Toxic documents that the model learns from, at most; of the others, twice as many.
TRAINING_DOCUMENTS = 2_000
EPOCHS = 20
#: Distinct words of a passage, about.
PASSAGE = 32
#: Times that the model learns anew from passages.
REFINED = 2
#: How much worse the threshold takes it to flag a share of the other documents than to miss that share of the toxic ones.
CAUTION = 5.0
_LETTERS = np.arange(256) != 0x20


@dataclass
class ToxicityModel:
    """``weight``: what an n-gram adds to the log-odds of a text that consists of it alone."""

    weight: np.ndarray
    bias: float


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The folded texts with all but the first occurrence of each word in a text blanked, so that repetition adds no weight.

    A blank comes first, so that each text begins with the blank before its first word."""
    data, offsets = folded(texts)
    start, end, code = words(data, _LETTERS)
    text = np.searchsorted(offsets, start, "right").astype(np.uint64)
    code = mix(code + text)
    order = np.argsort(code, kind="stable")
    again = order[1:][code[order[1:]] == code[order[:-1]]]
    step = np.zeros(len(data) + 1, np.int8)
    step[start[again]] = 1
    step[end[again]] = -1
    data = np.where(np.cumsum(step[:-1], dtype=np.int8) > 0, np.uint8(0x20), data)
    return np.concatenate([np.full(1, 0x20, np.uint8), data]), offsets


def passages(data: np.ndarray, offsets: np.ndarray, size: int = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """Where passages of about ``size`` words begin (and the last ends), and the text of each; a text has one at least."""
    start, _ = word_spans(data, _LETTERS)
    bounds = np.searchsorted(start, offsets)
    n = np.diff(bounds)
    place = np.arange(len(start)) - np.repeat(bounds[:-1], n)
    cuts = start[(place % size == 0) & (place > 0) & (np.repeat(n, n) - place >= size // 2)] - 1
    begin = np.unique(np.concatenate([offsets, cuts]))
    return begin, np.searchsorted(offsets, begin[:-1], "right") - 1


def log_odds(model: ToxicityModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log-odds that each part between ``bounds`` is toxic."""
    total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
    for at, bucket in grams(data, SIZES):
        places = np.searchsorted(at, bounds)
        some = np.flatnonzero(np.diff(places))
        if len(some):
            total[some] += np.add.reduceat(model.weight[bucket[: places[-1]]], places[some], dtype=np.float64)
        count += np.diff(places)
    return total / np.maximum(count, 1) + model.bias


def _features(model: ToxicityModel | None, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Distinct n-gram buckets with their shares, of each text or, given a model, of its most toxic passage.

    Of texts that are not toxic, the second one and two at random places are taken too."""
    data, offsets = distinct_words(batch.column("text"))
    bounds, text = offsets, np.arange(batch.num_rows)
    picked = text
    label = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int32)
    if model:
        bounds, text = passages(data, offsets)
        score = log_odds(model, data, bounds)
        place = np.arange(len(text)) - np.searchsorted(text, text)  # within the text
        worst, chance = np.lexsort((-score, text)), np.lexsort((mix(bounds[:-1].astype(np.uint64)), text))
        clean = label[text] == 0
        picked = np.union1d(worst[(place == 0) | clean & (place == 1)], chance[clean & (place < 2)])
    found = [np.searchsorted(bounds, at, "right").astype(np.int64) - 1 << 16 | bucket for at, bucket in grams(data, SIZES)]
    key, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
    cuts = np.searchsorted(key, np.arange(len(bounds)) << 16)
    rows = [(key[a:b].astype(np.uint16).tobytes(), (n[a:b] / max(n[a:b].sum(), 1)).astype(np.float16).tobytes()) for a, b in zip(cuts[picked], cuts[picked + 1])]
    return pa.RecordBatch.from_arrays([pa.array(label[text[picked]]), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())], ["toxic", "buckets", "shares"])


def fit(features: list[tuple[int, bytes, bytes]], epochs: int = EPOCHS, rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax jointly by Adam on mini-batches.

    The gradient of an n-gram's embedding is its share-weighted sum of errors
    times the softmax weights, so one pass over the features serves both."""
    rng = np.random.default_rng(seed)
    label = np.array([x[0] for x in features], np.float64)
    if len(set(label)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 20.0 if len(label) and label[0] else -20.0)
    buckets = [np.frombuffer(x[1], np.uint16) for x in features]
    shares = [np.frombuffer(x[2], np.float16) for x in features]
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = rng.normal(0, 1, (2, DIMENSIONS))
    bias = np.zeros(2)
    values = [embedding, softmax, bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    scale, step = 100.0, 0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(label)), max(1, len(label) // 256)):
            step += 1
            size = np.array([len(buckets[i]) for i in some])
            bucket = np.concatenate([buckets[i] for i in some]).astype(np.int64)
            share = np.concatenate([shares[i] for i in some]).astype(np.float64) * scale
            text = np.repeat(np.arange(len(some)), size)
            logit = np.stack([np.bincount(text, share * (embedding @ softmax[c])[bucket], len(some)) for c in (0, 1)], 1) + bias
            chance = 1 / (1 + np.exp(np.clip(logit[:, :1] - logit[:, 1:], -50, 50)))[:, 0]
            error = (chance - label[some]) / len(some)
            error = np.stack([-error, error], 1)
            pull = np.stack([np.bincount(bucket, share * error[text, c], BUCKETS) for c in (0, 1)], 1)
            slopes = [pull @ softmax + 1e-6 * embedding, pull.T @ embedding + 1e-4 * softmax, error.sum(0)]
            for v, g, (m, s) in zip(values, slopes, moments):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel((scale * embedding @ (softmax[1] - softmax[0])).astype(np.float32), float(bias[1] - bias[0]))


def threshold(toxic: np.ndarray, score: np.ndarray) -> float:
    """The score that parts toxic documents from others best: the middle of the best range, 0 if one kind is missing."""
    if len(set(toxic.tolist())) < 2:
        return 0.0
    order = np.argsort(-score, kind="stable")
    found = np.cumsum(toxic[order] == 1) / (toxic == 1).sum() - CAUTION * np.cumsum(toxic[order] == 0) / (toxic == 0).sum()
    last = np.append(np.diff(score[order]) < 0, True)  # equal scores stay together
    best = int(np.flatnonzero(last)[found[last].argmax()])
    return float(score[order][best : best + 2].mean()) if found[best] > 0 else 0.0


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model from the texts of ``documents`` and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    About ``most`` toxic documents and twice as many others are used at most; that bound also makes the broadcast of their ids small.  A fifth of them sets the threshold."""
    known = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    picked = bounded_sample(known.filter("toxic = 1"), "doc_id", most).unionByName(bounded_sample(known.filter("toxic = 0"), "doc_id", 2 * most))
    rows = materialize(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "labelled")
    apart = F.pmod(F.xxhash64(F.lit("threshold"), "doc_id"), F.lit(5)) == 0
    model = None
    for _ in range(REFINED + 1):
        now = map_slices(rows.filter(~apart).select("text", "toxic"), lambda b, model=model: _features(model, b), "toxic int, buckets binary, shares binary")
        model = fit([tuple(r) for r in now.collect()])
    scores = map_slices(rows.filter(apart).select("text", F.col("toxic").alias("doc_id")), lambda b: _score(model, b), "doc_id int, score double, predicted int").toPandas()
    share = scores["score"].to_numpy()
    model.bias -= threshold(scores["doc_id"].to_numpy(), np.log(share) - np.log1p(-share))
    return model


def _score(model: ToxicityModel, batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = distinct_words(batch.column("text"))
    bounds, text = passages(data, offsets)
    worst = np.maximum.reduceat(log_odds(model, data, bounds), np.searchsorted(text, np.arange(batch.num_rows))) if batch.num_rows else np.zeros(0)
    score = 1 / (1 + np.exp(-np.clip(worst, -30, 30)))
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) of each row.

    A null or empty text has the score of the model's bias alone.  Texts of any length are read whole; repeated rows are scored alike; an empty table gives an empty result; other columns are ignored."""
    kind = dict(documents.dtypes)["doc_id"]
    return map_slices(documents.select("doc_id", "text"), lambda b: _score(model, b), f"doc_id {kind}, score double, predicted int")


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled documents."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = learn_toxicity(documents, labels.filter(~held_out("doc_id")))
    return score_toxicity(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
