"""Ranked search: the documents that match the terms of each query item best.

Documents are cut down to the terms that the items ask for. For each item, the documents of a
block form a tree in the order of how frequent the terms are, so documents with the same
frequent terms share a path. Every subtree knows the largest number of occurrences of each
term and the smallest length penalty within it, which bound the scores of its documents.
The search goes down the most promising branch first and skips those whose bound is below
the worst of the best documents found so far.

All scores are whole numbers, so the order never depends on how the work was split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podrisk.llm.words import Words, buffers, hash_words, text_of, text_slices
from podrisk.session import write_and_read

BEST = 20
# Items that are searched for in one pass over the documents.
ITEMS_AT_ONCE = 2_000
# Documents of one tree, and of a subtree that is scored as a whole.
TREE_ROWS = 16_384
LEAF_ROWS = 64
TREE_CELLS = 1 << 21
NO_ID = np.iinfo(np.int64).max

_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def find_terms(texts: pa.Array) -> Words:
    """Runs of letters, digits and signs beyond ASCII, with A to Z in lower case."""
    data, offsets = buffers(texts)
    inside = _IN_TERM[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    start = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (cut[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return Words(_LOWER[data], start, end, np.searchsorted(start, offsets))


class Items(NamedTuple):
    """Terms of all items as sorted hashes; item ``i`` has ``terms[i]`` (places in ``hashes``), ``times[i]`` each."""

    ids: list[int]
    hashes: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]


def read_items(rows: list) -> Items:
    texts = pa.array([r.text or "" for r in rows], pa.string())
    words = find_terms(texts)
    hashes, place = np.unique(hash_words(words), return_inverse=True)
    found = [np.unique(place[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:], strict=False)]
    return Items([r.item_id for r in rows], hashes, [f[0] for f in found], [f[1] for f in found])


def restrict(asked: Broadcast):
    """Of each document: the number of its terms, and the asked ones with how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = asked.value
        for batch in batches:
            for begin, part in text_slices(batch.column("text")):
                words = find_terms(part)
                value = hash_words(words)
                at = np.minimum(np.searchsorted(hashes, value), max(0, len(hashes) - 1))
                hit = np.flatnonzero(hashes[at] == value) if len(hashes) else np.zeros(0, int)
                key = text_of(words, hit) << 32 | at[hit]
                key, times = np.unique(key, return_counts=True)
                held = np.bincount(key >> 32, minlength=len(part))
                ends = pa.array(np.append(0, np.cumsum(held)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(begin, len(part)),
                        pa.array(np.diff(words.first)),
                        pa.ListArray.from_arrays(ends, pa.array((key & 0xFFFFFFFF).astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                    ],
                    names=["doc_id", "n_terms", "terms", "times"],
                )

    return run


def contribution(weight: np.ndarray, times: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What each term adds to a score. It grows with ``times`` and falls with ``penalty``."""
    return weight * (1_000_000_000 * times // np.maximum(1000 * times + 12 * penalty, 1))


class Tree:
    """The documents of a block that hold any term of an item, in the order of their paths.

    Columns of ``times`` are the item's terms, the most frequent first. The documents of a subtree
    lie in a row, so a node is a range of rows and the column at which its documents part.
    """

    def __init__(self, times: np.ndarray, penalty: np.ndarray, ids: np.ndarray):
        present = np.packbits(times > 0, axis=1)
        order = np.lexsort(present.T[::-1])[::-1]
        self.times, self.penalty, self.ids = times[order], penalty[order], ids[order]
        self.present = self.times > 0

    def bound(self, low: int, high: int, weight: np.ndarray) -> int:
        """No document of the subtree scores more: it has the maxima of all terms and the least penalty."""
        return int(contribution(weight, self.times[low:high].max(axis=0), self.penalty[low:high].min()).sum())

    def children(self, low: int, high: int, depth: int) -> tuple[int, int]:
        """The column at which the paths of a range part, and the first row without that term."""
        # Rows are sorted by their terms, so a column that all or none have equal ends doesn't part them.
        parts = np.flatnonzero(self.present[low, depth:] != self.present[high - 1, depth:])
        if not len(parts):
            return -1, high
        depth += int(parts[0])
        return depth, low + int(self.present[low:high, depth].sum())


def search(tree: Tree, weight: np.ndarray, best: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """``(-score, id)`` of the best documents of ``best`` and the tree, in order."""
    stack = [(tree.bound(0, len(tree.ids), weight), 0, len(tree.ids), 0)]
    while stack:
        bound, low, high, depth = stack.pop()
        # A document that ties with the worst of the best may still win by its id.
        if bound <= 0 or (len(best) == size and bound < -best[-1][0]):
            continue
        column, middle = tree.children(low, high, depth) if high - low > LEAF_ROWS else (-1, high)
        if column >= 0:
            # The more promising branch comes last and is taken first.
            stack += sorted(
                (tree.bound(a, b, weight), a, b, column + 1) for a, b in ((low, middle), (middle, high))
            )
            continue
        score = contribution(weight, tree.times[low:high], tree.penalty[low:high, None]).sum(axis=1)
        hit = np.flatnonzero(score >= max(1, -best[-1][0] if len(best) == size else 1))
        hit = hit[np.lexsort((tree.ids[low:high][hit], -score[hit]))[:size]]
        found = zip((-score[hit]).tolist(), tree.ids[low:high][hit].tolist(), strict=True)
        best = sorted([*best, *found])[:size]
    return best


def search_block(block: pa.Table, items: Items, weights: np.ndarray, n: int, length: int,
                 best: list[list[tuple[int, int]]], size: int) -> None:
    """Search one block of restricted documents for every item, and update the ``best`` of each."""
    ids = block["doc_id"].fill_null(NO_ID).to_numpy()
    penalty = 75 + 25 * block["n_terms"].to_numpy() * n // length
    lists = block["terms"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
    terms = lists.flatten().to_numpy(zero_copy_only=False)
    times = block["times"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(terms, kind="stable")
    owner, times = owner[order], times[order]
    ends = np.searchsorted(terms[order], np.arange(len(items.hashes) + 1))
    count = np.diff(ends)
    for i, (asked, often) in enumerate(zip(items.terms, items.times, strict=True)):
        held = asked[count[asked] > 0]
        if not len(held):
            continue
        by_count = np.argsort(-count[held], kind="stable")
        held, weight = held[by_count], (often * weights[asked])[count[asked] > 0][by_count]
        # Very long items get smaller trees.
        step = max(LEAF_ROWS, TREE_CELLS // len(held))
        for low in range(0, len(ids), step):
            table = np.zeros((min(step, len(ids) - low), len(held)), dtype=np.int64)
            for column, term in enumerate(held):
                at = slice(ends[term], ends[term + 1])
                inside = slice(*(at.start + np.searchsorted(owner[at], [low, low + step])))
                table[owner[inside] - low, column] = times[inside]
            rows = np.flatnonzero(table.any(axis=1))
            if len(rows):
                tree = Tree(table[rows], penalty[low + rows], ids[low + rows])
                best[i] = search(tree, weight, best[i], size)


def best_of_part(items: Broadcast, weights: np.ndarray, n: int, length: int, size: int):
    """The best documents among those of a task, for every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Items = items.value
        best: list[list[tuple[int, int]]] = [[] for _ in asked.ids]
        for batch in batches:
            for begin in range(0, len(batch), TREE_ROWS):
                block = pa.Table.from_batches([batch.slice(begin, TREE_ROWS)])
                search_block(block, asked, weights, n, length, best, size)
        rows = [(i, None if d == NO_ID else d, -s) for i, found in zip(asked.ids, best, strict=True) for s, d in found]
        names = ["item_id", "doc_id", "score"]
        columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def search_items(docs: DataFrame, items: list, size: int) -> DataFrame:
    """The best documents of every task for a bounded list of items: ``item_id, doc_id, score``."""
    context = docs.sparkSession.sparkContext
    asked = read_items(items)
    restricted = write_and_read(
        docs.select("doc_id", "text").mapInArrow(
            restrict(context.broadcast(asked.hashes)), "doc_id long, n_terms long, terms array<int>, times array<int>"
        ),
        "search-terms",
    )
    n, length = restricted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row for each asked term at most.
    held = dict(restricted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array(
        [math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(asked.hashes))],
        dtype=np.int64,
    )
    return restricted.where("size(terms) > 0").mapInArrow(
        best_of_part(context.broadcast(asked), weights, n, max(1, length), size), "item_id long, doc_id long, score long"
    )


def best_documents(docs: DataFrame, items: DataFrame, size: int = BEST) -> DataFrame:
    """The ``size`` documents with the highest scores above 0 for each item.

    ``docs`` has ``doc_id`` (a long) and ``text``, ``items`` has ``item_id`` (a long) and ``text``; other columns are
    not read. Terms are runs of letters, digits and signs beyond ASCII; only A to Z are
    lower-cased. Rare terms count more, and long documents less. Documents with equal scores are
    ordered by their id, those without one last; rows that repeat a document are ranked one by one.
    Null and empty texts match nothing, and an item that no document matches has no rows.

    Returns ``item_id, rank, doc_id, score``. Items are searched in blocks of ``ITEMS_AT_ONCE``, each
    with one pass over the documents.
    """
    asked = items.select("item_id", "text").where("item_id IS NOT NULL")
    n_blocks = math.ceil(asked.count() / ITEMS_AT_ONCE) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)))
    found = None
    for block in range(n_blocks):
        part = search_items(docs, asked.where(F.col("block") == block).collect(), size)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select(
        "item_id", "rank", "doc_id", "score")
