"""Removal of passages that occur more than once in a corpus.

A window is a run of consecutive words of one document. Words that lie in a
window whose word sequence also starts anywhere else are removed, every copy
included. The work takes two passes:

1. Each task counts its windows in a count-min sketch. The merged sketches never
   count a window too low, so a window estimated to be unique is unique.
2. Only windows estimated to be repeated are grouped, by a 96-bit hash, which
   settles exactly which of them are. A task settles what repeats among its own texts
   and sends one window for all its copies to the group, so a passage that half of all
   documents share does not fill one group.

The sketch has a fixed size. A corpus that outgrows it sends more windows to the
second pass, and the result stays the same.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podrisk.llm.words import (
    buffers,
    find_words,
    hash_windows,
    hash_words,
    text_of,
    text_slices,
    window_starts,
)

SKETCH_ROWS = 2
SKETCH_BITS = 28
PART_BITS = 22
# Text that one group of the last pass rebuilds, and windows that one group of
# the second pass compares, on average.
GROUP_BYTES = 8 << 20
GROUP_WINDOWS = 1 << 20
# A suspected window: its hash in two parts, its document's key and the place of its first word.
WINDOW = {"first": np.uint32, "second": np.uint64, "row_key": np.int64, "at": np.int32}

KEPT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("kept_text", pa.string()),
    ]
)


def pack_gaps(values: np.ndarray) -> bytes:
    """Sorted integers as gaps of one byte each; a gap of 255 or more takes further bytes."""
    gaps = np.diff(values, prepend=0)
    more = gaps // 255
    ends = np.cumsum(more + 1) - 1
    out = np.full(len(values) + int(more.sum()), 255, dtype=np.uint8)
    out[ends] = gaps % 255
    return out.tobytes()


def unpack_gaps(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, dtype=np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps < 255]


def sketch_cells(first: np.ndarray, second: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each window in one row of the sketch, from its two hashes."""
    source = first if row % 2 == 0 else second
    return (source >> np.uint64(64 - bits * (1 + row // 2))) & np.uint64((1 << bits) - 1)


def count_windows(size: int, rows: int, bits: int):
    """Per task: the sketch of its windows, in parts of the sketch's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [[] for _ in range(rows)]
            for _, texts in text_slices(batch.column("text")):
                words = find_words(texts)
                starts, hashes = window_starts(words, size), hash_words(words)
                ways = [hash_windows(hashes, starts, size, way) for way in (0, 1)]
                for row in range(rows):
                    cells[row].append(sketch_cells(*ways, row, bits).astype(np.uint32))
            for row in range(rows):
                found = np.sort(np.concatenate([np.zeros(0, np.uint32), *cells[row]]))
                cells[row] = []
                # "Twice" says as much as any higher count.
                thrice = np.zeros(len(found), dtype=bool)
                thrice[2:] = found[2:] == found[:-2]
                found = found[~thrice]
                part = found >> PART_BITS
                cuts = np.flatnonzero(np.diff(part, prepend=-1))
                inside = (found & ((1 << PART_BITS) - 1)).astype(np.int64)
                packed = [pack_gaps(x) for x in np.split(inside, cuts[1:])] if len(cuts) else []
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(cuts), row, np.int32)),
                        pa.array(part[cuts].astype(np.int32)),
                        pa.array(packed, pa.binary()),
                    ],
                    names=["row", "part", "cells"],
                )

    return run


def merge_part(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up one part of the sketch over all tasks; a bit says "counted twice or more"."""
    seen = np.zeros(1 << PART_BITS, dtype=np.uint8)
    for batch in batches:
        for packed in batch.column("cells").to_pylist():
            cells = unpack_gaps(packed)
            again = np.diff(cells, prepend=-1) == 0
            seen[cells[again]] = 2
            once = cells[~again]
            seen[once] = np.minimum(seen[once] + 1, 2)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([key[0].as_py()], pa.int32()),
            pa.array([key[1].as_py()], pa.int32()),
            pa.array([zlib.compress(np.packbits(seen == 2).tobytes(), 1)], pa.binary()),
        ],
        names=["row", "part", "bits"],
    )


def repeated_cells(docs: DataFrame, size: int, rows: int, bits: int) -> dict:
    """The merged sketch as compressed bits by row and part.

    It never takes more than ``rows * 2**bits / 8`` bytes, whatever the corpus.
    """
    parts = (
        docs.select("text")
        .mapInArrow(count_windows(size, rows, bits), "row int, part int, cells binary")
        .groupBy("row", "part")
        .applyInArrow(merge_part, "row int, part int, bits binary")
    )
    return {(p.row, p.part): bytes(p.bits) for p in parts.collect()}


@functools.lru_cache(maxsize=1)
def unpacked(sketch: Broadcast, rows: int, bits: int) -> np.ndarray:
    """The bits of every row of the sketch, once per worker."""
    out = np.zeros((rows, 1 << (bits - PART_BITS), 1 << (PART_BITS - 3)), dtype=np.uint8)
    for at, packed in sketch.value.items():
        out[at] = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
    return out.reshape(rows, -1)


def by_hash(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of windows by hash, and whether each, in that order, equals the one before it."""
    order = np.lexsort((second, first))
    same = np.zeros(len(order), dtype=bool)
    same[1:] = (np.diff(first[order]) == 0) & (np.diff(second[order]) == 0)
    return order, same


def pack_groups(group: np.ndarray, n_groups: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row for each group with the bytes of its values; columns that are not given are empty.

    ``at`` is kept as the distance from the value before.
    """
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(n_groups + 1))
    present = np.flatnonzero(np.diff(cuts))
    packed = {name: [b""] * len(present) for name in WINDOW}
    for name, values in columns.items():
        for i, g in enumerate(present):
            own = values[order[cuts[g] : cuts[g + 1]]]
            packed[name][i] = (np.diff(own, prepend=np.int32(0)) if name == "at" else own).tobytes()
    return pa.RecordBatch.from_arrays(
        [pa.array(present.astype(np.int32))] + [pa.array(x, pa.binary()) for x in packed.values()],
        names=["group", *packed],
    )


def suspects(size: int, sketch: Broadcast, rows: int, bits: int, n_groups: int):
    """Windows estimated to be repeated, packed by group.

    Each window carries its document's key and the place of its first word. One window for
    each hash goes with it to the hash's group. Windows that repeat within the batch are settled: they
    go without a hash to groups that their documents choose.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for begin, texts in text_slices(batch.column("text")):
                words = find_words(texts)
                starts, hashes = window_starts(words, size), hash_words(words)
                ways = [hash_windows(hashes, starts, size, way) for way in (0, 1)]
                maybe = np.ones(len(starts), dtype=bool)
                for row, twice in enumerate(unpacked(sketch, rows, bits)):
                    cell = sketch_cells(*ways, row, bits).astype(np.int64)
                    held = twice[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)
                    maybe &= (held & 1).astype(bool)
                doc = text_of(words, starts[maybe])
                at = starts[maybe] - words.first[doc]
                first = (ways[0][maybe] >> np.uint64(32)).astype(np.uint32)
                kept.append((first, ways[1][maybe], doc + begin, at.astype(np.int32)))
            if not kept:
                continue
            first, second, doc, at = (np.concatenate(x) for x in zip(*kept, strict=True))
            row_key = batch.column("row_key").to_numpy()[doc]
            order, same = by_hash(first, second)
            one = np.sort(order[~same])
            yield pack_groups(
                (second[one] % np.uint64(n_groups)).astype(np.int32),
                n_groups,
                {"first": first[one], "second": second[one], "row_key": row_key[one], "at": at[one]},
            )
            settled = np.sort(order[same | np.append(same[1:], False)])
            yield pack_groups(
                (row_key[settled] % n_groups).astype(np.int32),
                n_groups,
                {"row_key": row_key[settled], "at": at[settled]},
            )

    return run


def confirm(n_homes: int):
    """Of one group, the settled windows and those whose hash really occurs more than once."""

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ones, settled = ([[np.zeros(0, kind)] for kind in WINDOW.values()] for _ in range(2))
        for batch in batches:
            for packed in zip(*(batch.column(name).to_pylist() for name in WINDOW), strict=True):
                values = [np.frombuffer(x, dtype=kind) for x, kind in zip(packed, WINDOW.values(), strict=True)]
                values[3] = np.cumsum(values[3], dtype=np.int32)
                for held, new in zip(open_ones if packed[0] else settled, values, strict=True):
                    held.append(new)
        first, second, row, at = (np.concatenate(x) for x in open_ones)
        order, same = by_hash(first, second)
        repeated = order[same | np.append(same[1:], False)]
        row = np.concatenate([row[repeated], *settled[2]])
        at = np.concatenate([at[repeated], *settled[3]])
        home = home_of(row, n_homes)
        by_home = np.argsort(home, kind="stable")
        cuts = np.searchsorted(home[by_home], np.arange(n_homes + 1))
        present = np.flatnonzero(np.diff(cuts))
        picked = [by_home[cuts[h] : cuts[h + 1]] for h in present]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(present.astype(np.int64)),
                pa.array([row[x].tobytes() for x in picked], pa.binary()),
                pa.array([at[x].tobytes() for x in picked], pa.binary()),
            ],
            names=["home", "row_key", "at"],
        )

    return run


def home_of(row_key: np.ndarray, n_homes: int) -> np.ndarray:
    """The group of documents that the last pass rebuilds together."""
    return row_key % n_homes


def remove_windows(size: int):
    """Rebuild the texts of one home without the words that repeated windows cover."""

    def run(key: tuple, docs: pa.Table, found: pa.Table) -> pa.Table:
        row, at = (
            np.frombuffer(b"".join(found.column(name).to_pylist()), dtype=kind)
            for name, kind in (("row_key", np.int64), ("at", np.int32))
        )
        out = []
        order = np.argsort(row, kind="stable")
        row, at = row[order], at[order]
        for batch in docs.to_batches():
            keys = batch.column("row_key").to_numpy()
            for begin, texts in text_slices(batch.column("text")):
                words = find_words(texts)
                own = keys[begin : begin + len(texts)]
                low, high = (np.searchsorted(row, own, side=s) for s in ("left", "right"))
                change = np.zeros(len(words.start) + 1, dtype=np.int64)
                n = high - low
                hits = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
                word = np.repeat(words.first[:-1], n) + at[hits]
                np.add.at(change, word, 1)
                np.add.at(change, word + size, -1)
                keep = np.cumsum(change)[:-1] == 0
                n_words = np.diff(words.first)
                n_kept = np.diff(np.append(0, np.cumsum(keep))[words.first])
                out.append(
                    pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").slice(begin, len(texts)),
                            pa.array(n_words.astype(np.int64)),
                            pa.array((n_words - n_kept).astype(np.int64)),
                            pa.array(join_words(texts, keep, words.first), pa.string()),
                        ],
                        schema=KEPT,
                    )
                )
        return pa.Table.from_batches(out, KEPT)

    return run


def join_words(texts: pa.Array, keep: np.ndarray, first: np.ndarray) -> list[str]:
    """The kept words of each text with one space between them."""
    data, offsets = buffers(texts)
    raw, out = data.tobytes(), []
    for i in range(len(texts)):
        words = raw[offsets[i] : offsets[i + 1]].split()
        kept = keep[first[i] : first[i + 1]]
        if not kept.all():
            words = [w for w, k in zip(words, kept.tolist(), strict=True) if k]
        out.append(b" ".join(words).decode())
    return out


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, sketch_rows: int = SKETCH_ROWS, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Remove each word in a ``window``-word sequence that also starts elsewhere in the corpus.

    Returns ``doc_id, n_words, n_removed, kept_text``; the kept words are unchanged
    and joined by one space. Windows are judged on the given texts. A null or empty
    text has no words. A text shorter than the window keeps them all. Rows are told
    apart by ``doc_id``; when rows share an id (or have none), each still counts as a
    document, and a word repeated in one of them goes from all rows of that id and
    text. Other columns are ignored. No documents give no rows.
    """
    docs = docs.select("doc_id", "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    n_bytes, n_words = docs.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)),
        F.coalesce(F.sum(F.octet_length("text") / 6), F.lit(0.0)),
    ).first()
    n_homes = 1 + n_bytes // GROUP_BYTES
    n_groups = 1 + int(n_words) // GROUP_WINDOWS
    context = docs.sparkSession.sparkContext
    sketch = context.broadcast(repeated_cells(docs, window, sketch_rows, sketch_bits))
    found = (
        docs.select("row_key", "text")
        .mapInArrow(
            suspects(window, sketch, sketch_rows, sketch_bits, n_groups),
            "group int, first binary, second binary, row_key binary, at binary",
        )
        .groupBy("group")
        .applyInArrow(confirm(n_homes), "home long, row_key binary, at binary")
    )
    return (
        docs.groupBy(F.pmod("row_key", F.lit(n_homes)).cast("long").alias("home"))
        .cogroup(found.groupBy("home"))
        .applyInArrow(
            remove_windows(window), "doc_id long, n_words long, n_removed long, kept_text string"
        )
    )
