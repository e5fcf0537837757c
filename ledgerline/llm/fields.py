"""A conditional random field whose nodes are linked by any edges.

Labels of linked nodes share potentials.  As the links may form loops, message
passing runs a fixed number of rounds, so a graph's marginals do not depend on
what else lies in the same batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 12
#: Share of the old message that stays in each round; without it, loops can swing.
DAMPING = 0.3


@dataclass
class Graph:
    """``features``: active features of each node (equally many).  Edge i links ``a[i]`` with ``b[i]`` and is of kind ``kind[i]``."""

    features: np.ndarray
    a: np.ndarray
    b: np.ndarray
    kind: np.ndarray


@dataclass
class Field:
    """``unary``: weight of each feature and label; ``pairs``: of each edge kind and pair of labels."""

    unary: np.ndarray
    pairs: np.ndarray


def _normal(x: np.ndarray) -> np.ndarray:
    """``x`` less the logarithm of its summed exponentials along the last axis."""
    top = x.max(axis=-1, keepdims=True)
    return x - top - np.log(np.exp(x - top).sum(axis=-1, keepdims=True))


def _gather(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``values`` that belong to each of ``n`` places."""
    return np.stack([np.bincount(at, values[:, k], n) for k in range(values.shape[1])], axis=1)


def marginals(field: Field, graph: Graph, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each node's labels and of each edge's pairs of labels, by loopy sum-product.

    ``known`` fixes the labels of some nodes (-1: free)."""
    n, m = len(graph.features), len(graph.a)
    labels = field.unary.shape[1]
    own = field.unary[graph.features].sum(axis=1)
    if known is not None:
        own = np.where((known[:, None] < 0) | (known[:, None] == np.arange(labels)), own, -1e6)
    source, target = np.concatenate([graph.a, graph.b]), np.concatenate([graph.b, graph.a])
    back = np.concatenate([np.arange(m) + m, np.arange(m)])
    weight = np.concatenate([field.pairs[graph.kind], field.pairs[graph.kind].transpose(0, 2, 1)])
    message = np.zeros((2 * m, labels))
    for _ in range(ROUNDS if m else 0):
        total = own + _gather(target, message, n)
        new = (total[source] - message[back])[:, :, None] + weight
        top = new.max(axis=1)
        new = _normal(top + np.log(np.exp(new - top[:, None]).sum(axis=1)))
        message = DAMPING * message + (1 - DAMPING) * new
    total = own + _gather(target, message, n)
    pairs = (total[graph.a] - message[m:])[:, :, None] + (total[graph.b] - message[:m])[:, None, :] + field.pairs[graph.kind]
    pairs = np.exp(_normal(pairs.reshape(m, labels * labels))).reshape(m, labels, labels)
    return np.exp(_normal(total)), pairs


def train(graph: Graph, known: np.ndarray, prior: Field, steps: int = 150, rate: float = 0.1, pull: float = 0.01) -> Field:
    """Weights under which the ``known`` labels are likely; nodes without one (-1) take whatever label fits.

    The slope of the likelihood is what the model expects with the known labels fixed less what it expects with all free.  ``pull`` draws the weights towards ``prior``, which holds for edge kinds that the training graph lacks."""
    field = Field(prior.unary.copy(), prior.pairs.copy())
    values, goals = (field.unary, field.pairs), (prior.unary, prior.pairs)
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1):
        (fixed, fixed_pairs), (free, free_pairs) = marginals(field, graph, known), marginals(field, graph)
        each = np.repeat(fixed - free, graph.features.shape[1], axis=0)
        slopes = [_gather(graph.features.ravel(), each, len(field.unary)), np.zeros_like(field.pairs)]
        np.add.at(slopes[1], graph.kind, fixed_pairs - free_pairs)
        for v, goal, g, (m, s) in zip(values, goals, slopes, moments):
            g = g - pull * (v - goal)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return field
