"""Alignment of the tokens that two tokenizers make of the same text.

Tokens of both are laid over the text's bytes. All tokens are sorted by their start, and the
running maximum of their ends shows where both tokenizers have a token boundary: there one
group ends and the next begins. Within a group every overlap of two tokens is a link.

How many documents hold a pair of linked tokens is counted over the whole corpus. The documents
of a block share one list of pairs, so counts travel once for each block and pair, not
once for each document.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.llm.bpe import SPLIT, byte_letters, spread, tokenizer_name
from podrisk.llm.words import text_slices
from podrisk.session import write_and_read

# Text of the documents that share one list of pairs, and of those that are aligned at once.
BLOCK_BYTES = 2 << 20
SLICE_BYTES = 1 << 18
# Signs from here on may be letters that not every library knows yet.
LATER_SIGNS = re.compile("[\u0530-\U0010ffff]")


class Pieces(NamedTuple):
    """The bytes of every token of a vocabulary: token ``i`` is ``data[start[i]:start[i] + length[i]]``."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def text_of(self, ids: np.ndarray) -> bytes:
        return self.data[spread(self.start[ids], self.length[ids])].tobytes()


def pieces_of(tokens: list[bytes]) -> Pieces:
    length = np.array([len(t) for t in tokens], dtype=np.int64)
    return Pieces(np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(length) - length, length)


class Aligned(NamedTuple):
    """Tokens of all aligned texts in a row, by tokenizer, with the group of each, and their links.

    ``n_a`` and ``n_b`` are the tokens of each text, 0 for those that can't be aligned. A link is a
    place in ``a`` and one in ``b``.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray


def align_spans(length_a: np.ndarray, length_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups and links of two rows of tokens over the same bytes, given their lengths.

    Gives the group of each A token and of each B token, and the places of the linked ones.
    """
    end_a, end_b = np.cumsum(length_a), np.cumsum(length_b)
    start_a, start_b = end_a - length_a, end_b - length_b
    start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    order = np.lexsort((np.arange(len(start)), start))
    reach = np.maximum.accumulate(end[order])
    breaks = np.append(False, start[order][1:] >= reach[:-1])[: len(order)]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(breaks)
    first = np.searchsorted(end_b, start_a, side="right")
    n = np.searchsorted(start_b, end_a, side="left") - first
    return group[: len(length_a)], group[len(length_a) :], np.repeat(np.arange(len(n)), n), spread(first, n)


class Tokenizers:
    """A byte-level BPE (A) and a sentence-piece model (B)."""

    def __init__(self, a_file: str, b_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        with open(a_file, encoding="utf-8") as file:
            definition = file.read()
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        letters = {x: b for b, x in enumerate(byte_letters())}
        vocabulary = json.loads(definition)["model"]["vocab"]
        tokens = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            tokens[i] = bytes(letters.get(x, 0) for x in token)
        self.a_pieces = pieces_of(tokens)
        # A second library encodes the same vocabulary faster, where ids follow the order of the merges.
        merges = [m.split(" ") if isinstance(m, str) else m for m in json.loads(definition)["model"]["merges"]]
        merged = [vocabulary[a + b] for a, b in merges]
        self.fast_a = None
        if merged == sorted(merged):
            from tiktoken import Encoding

            special = {t["id"] for t in json.loads(definition)["added_tokens"]}
            ranks = {token: i for i, token in enumerate(tokens) if token and i not in special}
            self.fast_a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_file)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_pieces = pieces_of([
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ])
        size = max(len(tokens), len(names))
        # The written id of every token behind each sign that can stand before it.
        self.written = {sign: np.array([f"{sign}{i}" for i in range(size)], dtype=object) for sign in ",;|"}

    def a_ids(self, text: str) -> list[int]:
        """The A tokens of a text with a space before it."""
        if self.fast_a and not LATER_SIGNS.search(text):
            return self.fast_a.encode_ordinary(" " + text)
        return self.a.encode(" " + text, add_special_tokens=False).ids

    def align(self, texts: list[str]) -> Aligned:
        """Align whole texts. Empty ones, and those that a tokenizer doesn't give back as they are, have no tokens."""
        a = [np.array(self.a_ids(t), dtype=np.int64) for t in texts]
        b = [np.array(x, dtype=np.int64) for x in self.b.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or self.a_pieces.text_of(a[i]) != whole or self.b_pieces.text_of(b[i]) != whole:
                a[i] = b[i] = np.zeros(0, np.int64)
        flat_a, flat_b = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (a, b))
        # Both cover the same bytes of each text, so also those of all texts in a row.
        spans = align_spans(self.a_pieces.length[flat_a], self.b_pieces.length[flat_b])
        n_a, n_b = (np.array([len(x) for x in y], dtype=np.int64) for y in (a, b))
        return Aligned(n_a, n_b, flat_a, flat_b, *spans)

    def written_groups(self, aligned: Aligned) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2``, with token ids in order."""
        out = np.empty(len(aligned.a) + len(aligned.b), dtype=object)
        sides = [
            (aligned.a, aligned.group_a, np.searchsorted(aligned.group_b, aligned.group_a, side="left"), ";"),
            (aligned.b, aligned.group_b, np.searchsorted(aligned.group_a, aligned.group_b, side="right"), "|"),
        ]
        for ids, group, others_before, sign in sides:
            leads = np.diff(group, prepend=-1) != 0
            out[np.arange(len(ids)) + others_before] = np.where(leads, self.written[sign][ids], self.written[","][ids])
        ends = np.append(0, np.cumsum(aligned.n_a + aligned.n_b))
        return ["".join(out[i:j])[1:] for i, j in zip(ends, ends[1:], strict=False)]


@functools.lru_cache(maxsize=1)
def load(a_name: str, b_name: str) -> Tokenizers:
    """The tokenizers of files that Spark has sent to the executors, once per worker."""
    return Tokenizers(SparkFiles.get(a_name), SparkFiles.get(b_name))


def token_groups(docs: DataFrame, a_path: str, b_path: str, text: str = "text", into: str = "groups") -> DataFrame:
    """Add the groups of each whole text as column ``into``, written as ``a1,a2|b1;a3|b2``.

    ``a_path`` is a byte-level BPE file of the tokenizers library, ``b_path`` a sentence-piece
    model that puts a space before the text; A gets the text with that space. Null and empty
    texts, and those that a tokenizer changes, get an empty text. All other columns stay.
    """
    names = tokenizer_name(docs, a_path), tokenizer_name(docs, b_path)

    @F.arrow_udf("string")
    def groups(texts: pa.Array) -> pa.Array:
        both, out = load(*names), []
        for _, part in text_slices(texts, SLICE_BYTES):
            out += both.written_groups(both.align(part.to_pylist()))
        return pa.array(out, pa.string())

    return docs.withColumn(into, groups(F.col(text)))


BLOCK_SCHEMA = """block string, docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long,
    groups_sha256: string>>, pairs array<long>, held array<long>, n_pairs array<int>, place array<int>, times array<int>"""


def align_blocks(names: tuple[str, str], pair_base: int):
    """One row for each block of documents, with the distinct linked pairs that its documents hold.

    ``held`` tells how many documents hold each pair. The pairs of all documents stand in a
    row: ``n_pairs`` of each document, their ``place`` in ``pairs`` and how many ``times`` they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, n_blocks = TaskContext.get(), 0
        both = load(*names)
        for batch in batches:
            for begin, block in text_slices(batch.column("text"), BLOCK_BYTES):
                docs, owners, keys, counts = [], [], [], []
                for at, part in text_slices(block, SLICE_BYTES):
                    aligned = both.align(part.to_pylist())
                    owner = np.repeat(np.arange(len(part)), aligned.n_a)
                    link_owner = owner[aligned.links_a]
                    pair = aligned.a[aligned.links_a] * pair_base + aligned.b[aligned.links_b]
                    order = np.lexsort((pair, link_owner))
                    pair, pair_owner = pair[order], link_owner[order]
                    new = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(pair_owner, prepend=-1) != 0))
                    owners.append(pair_owner[new] + at)
                    keys.append(pair[new])
                    counts.append(np.diff(new, append=len(pair)))
                    n_groups = np.bincount(owner[np.diff(aligned.group_a, prepend=-1) != 0], minlength=len(part))
                    n_links = np.bincount(link_owner, minlength=len(part))
                    digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in both.written_groups(aligned)]
                    docs += zip(aligned.n_a.tolist(), aligned.n_b.tolist(), n_groups.tolist(), n_links.tolist(), digests, strict=True)
                pairs, place, held = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
                ids = batch.column("doc_id").slice(begin, len(block)).to_pylist()
                fields = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
                # A task that runs again gives its blocks the same names.
                row = {
                    "block": f"{task.partitionId()}-{n_blocks}",
                    "docs": [dict(zip(fields, (i, *d), strict=True)) for i, d in zip(ids, docs, strict=True)],
                    "pairs": pairs,
                    "held": held,
                    "n_pairs": np.bincount(np.concatenate(owners), minlength=len(block)).astype(np.int32),
                    "place": place.astype(np.int32),
                    "times": np.concatenate(counts).astype(np.int32),
                }
                n_blocks += 1
                yield pa.RecordBatch.from_pylist([row], schema=ARROW_BLOCK)

    return run


ARROW_BLOCK = pa.schema([
    ("block", pa.string()),
    ("docs", pa.list_(pa.struct([
        ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
        ("n_links", pa.int64()), ("groups_sha256", pa.string())]))),
    ("pairs", pa.list_(pa.int64())), ("held", pa.list_(pa.int64())),
    ("n_pairs", pa.list_(pa.int32())), ("place", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
])


def link_sums(*columns: str | Column) -> Column:
    """Of each document of a block, its links with their token's best partner, and the counts of all its links.

    Takes the columns ``n_pairs, place, times`` of a block, and the count of each of its pairs
    and whether that is the best of its A token.
    """

    @F.arrow_udf("array<struct<n_best: long, count_sum: long>>")
    def sums(n_pairs: pa.Array, place: pa.Array, times: pa.Array, counts: pa.Array, best: pa.Array) -> pa.Array:
        out = []
        for row in zip(n_pairs, place, times, counts, best, strict=True):
            n, at, often, count, top = (
                x.values.to_numpy(zero_copy_only=False).astype(np.int64) if x.is_valid else np.zeros(0, np.int64)
                for x in row
            )
            ends = np.append(0, np.cumsum(n))
            totals = [np.append(0, np.cumsum(often * value[at]))[ends] for value in (top, count)]
            out.append([{"n_best": a, "count_sum": b} for a, b in np.diff(totals).T.tolist()])
        return pa.array(out, pa.list_(pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])))

    return sums(*columns)


def alignment_statistics(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align the tokens of every whole text, and judge each link by how common its pair of tokens is.

    The tokenizers are those of :func:`token_groups`. A pair's count is the number of documents
    that hold it linked. Returns, for each row of ``docs``, ``doc_id, n_a, n_b, n_groups, n_links``, the number
    of links whose count is the highest of their A token (``n_best``), the sum of the links' counts
    (``count_sum``) and ``groups_sha256``, a digest of the written groups. Null and empty texts, and
    those that a tokenizer changes, have zeros and an empty digest. Rows that repeat a
    document count as several. Only ``doc_id`` (a long) and ``text`` are read. No documents give no rows.
    """
    names = tokenizer_name(docs, a_path), tokenizer_name(docs, b_path)
    pair_base = 1 << 20  # above every token id
    blocks = write_and_read(
        docs.select("doc_id", "text").mapInArrow(align_blocks(names, pair_base), BLOCK_SCHEMA), "aligned-blocks"
    )
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "p")).select(
        "block", "at", F.col("p.pairs").alias("pair"), F.col("p.held").alias("held"))
    counts = write_and_read(listed.groupBy("pair").agg(F.sum("held").alias("count")), "pair-counts")
    a = F.floor(F.col("pair") / pair_base).alias("a")
    highest = counts.groupBy(a).agg(F.max("count").alias("highest"))
    judged = counts.withColumn("a", a).join(highest, "a").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = (
        listed.join(judged, "pair")
        .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("known"))
    )
    sums = link_sums("n_pairs", "place", "times", F.col("known.count"), F.col("known.best"))
    return (
        blocks.select("block", "docs", "n_pairs", "place", "times").join(known, "block", "left")
        .select("docs", sums.alias("sums"))
        .select(F.explode(F.arrays_zip("docs", "sums")).alias("d"))
        .select("d.docs.*", "d.sums.*")
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    )
