"""The language of texts, told by a small convolutional network over their bytes.

Filters of several widths slide over the bytes of a window. The strongest response of each
filter anywhere in the window feeds a softmax over the languages. The network is trained on
the driver from a bounded number of labelled windows. Texts of any length are cut into windows of one
size; the windows' evidence is averaged, so every byte of a text counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podrisk.llm.words import buffers, text_slices

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Windows that the network looks at together, which bounds its memory.
WINDOWS_AT_ONCE = 32
TEXTS_PER_LANGUAGE = 1000
WINDOWS_PER_TEXT = 3
EPOCHS = 3
BATCH = 64
LEARNING_RATE = 0.01
UNDETERMINED = "und"


class Network(NamedTuple):
    """``bytes_to``: for each byte value, its part in every filter at every place of the filter."""

    languages: list[str]
    bytes_to: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in windows, zeros behind the end of a text, and the text of each window."""
    data, offsets = buffers(texts)
    size = np.diff(offsets)
    n = -(-size // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(n)), n)
    start = offsets[:-1][owner] + WINDOW_BYTES * (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n))
    padded = np.append(data, np.zeros(WINDOW_BYTES, np.uint8))
    windows = padded[start[:, None] + np.arange(WINDOW_BYTES)]
    left = offsets[1:][owner] - start
    for i in np.flatnonzero(left < WINDOW_BYTES):
        windows[i, left[i] :] = 0
    return windows, owner


def filter_tables(net: Network) -> list[list[np.ndarray]]:
    """For each width, what every byte value adds to its filters, by place in the filter."""
    tables, at = [], 0
    for width in WIDTHS:
        tables.append([net.bytes_to[:, at + k * FILTERS : at + (k + 1) * FILTERS] for k in range(width)])
        at += width * FILTERS
    return tables


def paired(tables: list[list[np.ndarray]]) -> list[list[np.ndarray]]:
    """The same with two places joined to one where possible, for pairs of bytes: half the look-ups."""
    return [
        [(t[k][:, None] + t[k + 1]).reshape(-1, FILTERS) if k + 1 < len(t) else t[k] for k in range(0, len(t), 2)]
        for t in tables
    ]


def responses(tables: list[list[np.ndarray]], windows: np.ndarray) -> Iterator[np.ndarray]:
    """The responses of the filters of each width: by place in the window, window and filter."""
    single = np.ascontiguousarray(windows.T)
    pair = single[:-1].astype(np.uint16) << 8 | single[1:]
    for width, parts in zip(WIDTHS, tables, strict=True):
        n, at, total = WINDOW_BYTES - width + 1, 0, None
        for table in parts:
            values, span = (single, 1) if len(table) == 256 else (pair, 2)
            part = np.take(table, values[at : at + n], axis=0)
            total = part if total is None else np.add(total, part, out=total)
            at += span
        yield total


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit(windows: np.ndarray, labels: list[str], seed: int = 7) -> Network:
    """Train a network on labelled windows, all languages with equal weight in total."""
    languages, target = np.unique(np.array(labels, dtype=object).astype(str), return_inverse=True)
    rng = np.random.default_rng(seed)
    n_filters = FILTERS * len(WIDTHS)
    values = [
        rng.normal(0, 0.1, (256, FILTERS * sum(WIDTHS))).astype(np.float32),
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.1, (n_filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    ]
    share = len(target) / len(languages) / np.bincount(target, minlength=len(languages))
    # Of every filter: its place among all of one width, and the first column of that width.
    number = np.tile(np.arange(FILTERS), len(WIDTHS))
    first = np.repeat(np.cumsum([0, *WIDTHS[:-1]]) * FILTERS, FILTERS)
    width = np.repeat(WIDTHS, FILTERS)
    mean, square, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(target))
        for begin in range(0, len(order), BATCH):
            rows = order[begin : begin + BATCH]
            net = Network(list(languages), *values)
            totals = list(responses(filter_tables(net), windows[rows]))
            places = [t.argmax(axis=0) for t in totals]
            seen = [np.take_along_axis(t, p[None], axis=0)[0] for t, p in zip(totals, places, strict=True)]
            place, seen = np.hstack(places), np.maximum(np.hstack(seen) + net.filter_bias, 0)
            error = softmax(seen @ net.weights + net.bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error *= (share[target[rows]] / len(rows))[:, None]
            back = (error @ net.weights.T * (seen > 0)).astype(np.float32)
            change = [np.zeros_like(values[0]), back.sum(axis=0), seen.T @ error, error.sum(axis=0)]
            for k in range(max(WIDTHS)):
                # Only the bytes under a filter's strongest response take part in it.
                used = np.flatnonzero(width > k)
                byte = np.take_along_axis(windows[rows], place[:, used] + k, axis=1)
                np.add.at(change[0], (byte, first[used] + k * FILTERS + number[used]), back[:, used])
            step += 1
            for i, c in enumerate(change):
                mean[i] += 0.1 * (c - mean[i])
                square[i] += 0.001 * (c * c - square[i])
                rate = LEARNING_RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                values[i] = (values[i] - rate * mean[i] / (np.sqrt(square[i]) + 1e-8)).astype(np.float32)
    return Network(languages.tolist(), *values)


def probabilities(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability of each language for each text; texts without bytes have all alike."""
    tables = paired(filter_tables(net))
    total = np.zeros((len(texts), len(net.languages)))
    n = np.zeros(len(texts))
    for at, part in text_slices(texts):
        windows, owner = windows_of(part)
        for begin in range(0, len(windows), WINDOWS_AT_ONCE):
            some = slice(begin, begin + WINDOWS_AT_ONCE)
            seen = np.hstack([t.max(axis=0) for t in responses(tables, windows[some])])
            seen = np.maximum(seen + net.filter_bias, 0)
            # A short last window counts by its share of bytes.
            filled = (windows[some] > 0).mean(axis=1)
            np.add.at(total, at + owner[some], (seen @ net.weights + net.bias) * filled[:, None])
            np.add.at(n, at + owner[some], filled)
    return softmax(total / np.maximum(n, 1e-9)[:, None])


def train(docs: DataFrame, labels: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Network:
    """Learn languages from labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``language``. Of each language at
    most ``texts_per_language`` documents are used, picked by a hash of the id, with up to
    ``WINDOWS_PER_TEXT`` windows spread evenly over the text. Null languages, null ids and null or empty texts teach nothing.
    Should a document have several labels, the least counts.
    """
    known = labels.where("language IS NOT NULL").groupBy("doc_id").agg(F.min("language").alias("language"))
    # Of a frequent language only about twice as many as needed are sorted, however many there are.
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / (1 << 30)
    sizes = known.groupBy("language").count()
    # One row for each language. Joined by broadcast, the rest is dropped before it is shuffled.
    known = known.join(F.broadcast(sizes), "language").where(chance * F.col("count") <= 2 * texts_per_language + 10)
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= texts_per_language)
    # At most texts_per_language rows of each language.
    picked = F.broadcast(picked.select("doc_id", "language"))
    chars = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0))
    starts = F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_PER_TEXT - 1)), lambda i: F.floor(chars * i / (WINDOWS_PER_TEXT - 1)))
    )
    samples = (
        docs.select("doc_id", "text").where("text <> ''").join(picked, "doc_id")
        .select("language", F.explode(F.transform(starts, lambda i: F.substring("text", i.cast("int") + 1, F.lit(WINDOW_BYTES)))).alias("text"))
        .toArrow()
    )
    if not len(samples):
        return fit(np.zeros((1, WINDOW_BYTES), np.uint8), [UNDETERMINED])
    # Signs may take several bytes: only the first window of each sample is kept.
    windows, owner = windows_of(samples["text"].combine_chunks())
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    order = np.lexsort(windows[first].T[:8])
    return fit(windows[first][order], [samples["language"][int(owner[i])].as_py() for i in first[order]])


def language(net: Network, text: str | Column = "text") -> Column:
    """``language`` and ``score`` (0 to 1) of each whole text; null texts and those without any letter are ``und``."""
    column = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("struct<language: string, score: double>")
    def told(texts: pa.Array) -> pa.Array:
        p = probabilities(net, texts)
        best = p.argmax(axis=1)
        names = pa.array([net.languages[i] for i in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(p[np.arange(len(p)), best])], names=["language", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    return F.when(column.rlike(r"\p{L}"), told(column)).otherwise(none)
