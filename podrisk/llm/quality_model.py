"""Document quality from text statistics, by histogram gradient-boosted trees.

The trees are complete binary trees stored in flat arrays, so scoring walks all
texts of a batch down one level at a time with numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.llm.words import buffers, find_words, hash_words, text_slices

# The share of a text's bytes that each of these sets makes up is a feature.
BYTE_SETS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>",
    b"!?",
    b".,;:",
    b"\n",
)
N_FEATURES = len(BYTE_SETS) + 6
MAX_TRAINING_ROWS = 20_000


class Trees(NamedTuple):
    """``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of features for each text; an empty text has zeros."""
    data, offsets = buffers(texts)
    words = find_words(texts)
    hashes = hash_words(words)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), n_words)
    out = np.zeros((len(texts), N_FEATURES))
    for i, members in enumerate(BYTE_SETS):
        table = np.zeros(256, dtype=np.uint8)
        table[list(members)] = 1
        total = np.append(0, np.cumsum(table[data], dtype=np.int64))
        out[:, i] = np.diff(total[offsets]) / n_bytes
    keys = np.sort(owner.astype(np.uint64) << np.uint64(52) | hashes >> np.uint64(12))
    distinct = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    follows = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    length = np.bincount(owner, words.end - words.start, minlength=len(texts))
    each = np.maximum(n_words, 1)
    i = len(BYTE_SETS)
    out[:, i] = np.log1p(n_words)
    out[:, i + 1] = length / each
    out[:, i + 2] = np.bincount((distinct >> np.uint64(52)).astype(int), minlength=len(texts)) / each
    out[:, i + 3] = np.bincount(owner[1:][follows], minlength=len(texts)) / each
    out[:, i + 4] = np.bincount(owner, words.end - words.start == 1, minlength=len(texts)) / each
    out[:, i + 5] = n_words / n_bytes
    return out


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    n_bins: int = 64,
    rate: float = 0.15,
    smoothing: float = 5.0,
) -> Trees:
    """Boost trees on the log loss; splits are sought between quantile bins of the features."""
    n, n_features = x.shape
    quantiles = np.linspace(0, 1, n_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, f], quantiles)) for f in range(n_features)]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(n, base)
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((n_trees, inner), dtype=np.int64)
    threshold = np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, leaves))
    for tree in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        pull, weight = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            cut = np.full(width, n_bins)
            for f in range(n_features):
                cell = (node - first) * n_bins + binned[:, f]
                pulls, weights = (
                    np.bincount(cell, v, width * n_bins).reshape(width, n_bins)
                    for v in (pull, weight)
                )
                left, heavy = np.cumsum(pulls, axis=1), np.cumsum(weights, axis=1)
                all_pull, all_weight = left[:, -1:], heavy[:, -1:]
                gain = (
                    left**2 / (heavy + smoothing)
                    + (all_pull - left) ** 2 / (all_weight - heavy + smoothing)
                    - all_pull**2 / (all_weight + smoothing)
                )[:, : len(edges[f])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better] = gain[better, at[better]]
                cut[better] = at[better]
                feature[tree, first + better] = f
                threshold[tree, first + better] = edges[f][at[better]]
            here = node - first
            goes_right = binned[np.arange(n), feature[tree, node]] > cut[here]
            node = 2 * node + 1 + goes_right
        leaf = node - inner
        value[tree] = (
            rate
            * np.bincount(leaf, pull, leaves)
            / (np.bincount(leaf, weight, leaves) + smoothing)
        )
        score += value[tree][leaf]
    return Trees(base, feature, threshold, value)


def predict(trees: Trees, x: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row of features."""
    score = np.full(len(x), trees.base)
    inner = trees.feature.shape[1]
    for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value, strict=True):
        node = np.zeros(len(x), dtype=np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        score += value[node - inner]
    return 1 / (1 + np.exp(-score))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Learn from at most ``max_rows`` labelled documents, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows without either are left
    out. With no labelled document every text scores 0.5.
    """

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [row for _, part in text_slices(texts) for row in statistics(part)]
        return pa.array(rows, pa.list_(pa.float64()))

    picked = (
        labels.select("doc_id", "label")
        .dropna()
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # At most max_rows ids are broadcast, and as many short rows come to the driver.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("doc_id", "label", features("text").alias("x"))
        .orderBy("doc_id", "x")
        .collect()
    )
    if not rows:
        return Trees(0.0, np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)))
    return fit_trees(np.array([r.x for r in rows]), np.array([float(r.label) for r in rows]))


def quality_score(trees: Trees, text: str | Column = "text") -> Column:
    """The probability that a whole text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [predict(trees, statistics(part)) for _, part in text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(F.col(text) if isinstance(text, str) else text)
