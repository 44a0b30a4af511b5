"""Byte-level BPE encoding and decoding with a tokenizer file of the tokenizers library.

Texts are cut before white space, and each different piece is encoded once for
many texts. Encoding merges many words at once: the symbols of all new words lie
in one flat array. Each round merges the lowest-ranked pair of each word, until no
pair is left, and looks up only the pairs that are new, by binary search over the
sorted pair keys of the merge table. Tokens of frequent words are kept between batches.
"""

from __future__ import annotations

import functools
import heapq
import json
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.llm.words import buffers, text_slices

# The split of byte-level BPE: contractions, then letters, digits and other signs
# with the space before them, then white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same split for pieces that each end in a GAP, which no text can hold.
GAP = "\ud800"
SPLIT_PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\ud800]+|\s+(?![^\s\ud800])|\s+|\ud800"
# White space beyond ASCII, as numbers of its UTF-8 bytes.
WIDE_BLANKS = [
    int.from_bytes(chr(c).encode())
    for c in [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
]
# Bytes of text whose pieces are compared with each other.
SLICE_BYTES = 4 << 20
KEPT_WORDS = 200_000
# Longer words, in bytes, are merged one by one: a round over all of them would touch too much for one merge.
LONG_WORD = 8192
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), 256)]
    others = [b for b in range(256) if b not in set(plain)]
    letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        vocab, merges = loaded["model"]["vocab"], loaded["model"]["merges"]
        self.definition = definition
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        letters = byte_letters()
        self.byte_ids = np.array([vocab[x] for x in letters], dtype=np.int64)
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.byte_ranks = self.ranks(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))
        byte_of = {x: b for b, x in enumerate(letters)}
        pieces = [b""] * self.size
        for token, i in vocab.items():
            pieces[i] = bytes(byte_of[x] for x in token)
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.piece_data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.piece_length = np.array([len(p) for p in pieces], dtype=np.int64)
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.split, self.split_pieces = regex.compile(SPLIT), regex.compile(SPLIT_PIECES)
        self.special_bytes = [token.encode() for token in self.special]
        self.find_special = regex.compile(b"|".join(map(regex.escape, self.special_bytes)))
        # Known words: a gap has no tokens, and a special token has its own.
        self.index = {word: i for i, word in enumerate([GAP, *self.special])}
        self.tokens = np.array([*self.special.values()], dtype=np.int64)
        self.starts = np.append(0, np.arange(len(self.index)))

    @functools.cached_property
    def recent(self):
        """Letters and digits newer than Python's own Unicode tables.

        The tokenizers library may not know them yet, so texts that hold one are
        split by the library itself.
        """
        known = regex.compile(r"[\p{L}\p{N}]")
        new = [
            c
            for c in map(chr, range(0x530, sys.maxunicode + 1))
            if unicodedata.category(c) == "Cn" and known.match(c)
        ]
        return regex.compile("[" + "".join(new) + "]") if new else None

    @functools.cached_property
    def library_split(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition).pre_tokenizer.pre_tokenize_str

    def pieces(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The different pieces of the texts, the pieces in a row by number, and the number of each text's.

        A piece is a special token, or white space with the signs after it. No word of the split crosses its ends.
        """
        data, offsets = buffers(texts)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = blank[1:] & ~blank[:-1]
        # White space beyond ASCII belongs to the white space after it.
        wide = np.flatnonzero(cut[1:] & (data >= 0x80)) + 1
        two = data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
        cut[wide[np.isin(two, WIDE_BLANKS) | np.isin(data[wide - 3].astype(np.int64) << 16 | two, WIDE_BLANKS)]] = False
        cut[offsets] = True
        raw = data.tobytes() if self.special else b""
        if any(token in raw for token in self.special_bytes):
            for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                for found in self.find_special.finditer(raw, begin, end):
                    cut[found.start() : found.end()] = False
                    cut[[found.start(), found.end()]] = True
        at = np.flatnonzero(cut)
        in_a_row = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data)).dictionary_encode()
        different = in_a_row.dictionary.to_numpy(zero_copy_only=False).tolist()
        return different, in_a_row.indices.to_numpy(), np.diff(np.searchsorted(at, offsets))

    def words(self, pieces: list[str], check: bool) -> list[str]:
        """The parts of all pieces that merges don't cross, with a gap after each piece."""
        joined = GAP.join([*pieces, ""])
        if self.special.keys().isdisjoint(pieces) and not (check and self.recent and self.recent.search(joined)):
            return self.split_pieces.findall(joined)
        return [w for p in pieces for w in (*([p] if p in self.special else self.plain(p, check)), GAP)]

    def plain(self, text: str, check: bool) -> list[str]:
        if check and self.recent and self.recent.search(text):
            return [text[a:b] for _, (a, b) in self.library_split(text)]
        return self.split.findall(text)

    @functools.cached_property
    def pairs(self) -> dict[int, tuple[int, int]]:
        """Rank and merged token of each pair, by its key."""
        values = zip(self.pair_ranks.tolist(), self.merged[self.pair_ranks].tolist(), strict=True)
        return dict(zip(self.pair_keys.tolist(), values, strict=True))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; ``NO_RANK`` if it never merges."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_RANK)

    def merge_long(self, word: str) -> np.ndarray:
        """Token ids of one long word: pairs wait in a heap, and a merge only looks at its neighbours."""
        ids = self.byte_ids[np.frombuffer(word.encode(), dtype=np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = []

        def wait(i: int, push) -> None:
            if i >= 0 and after[i] < n and (found := self.pairs.get(ids[i] * self.size + ids[after[i]])):
                push((found[0], i, ids[i], ids[after[i]], found[1]))

        for i in range(n - 1):
            wait(i, waiting.append)
        heapq.heapify(waiting)
        push = functools.partial(heapq.heappush, waiting)
        while waiting:
            _, i, left, right, merged = heapq.heappop(waiting)
            j = after[i]
            # The pair may be gone by now.
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            wait(before[i], push)
            wait(i, push)
        return np.array([x for x in ids if x >= 0], dtype=np.int64)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words in a row, and the number of each word's."""
        long = [len(w) > LONG_WORD // 4 and len(w.encode()) > LONG_WORD for w in words]
        if any(long):
            short, counts = self.merge([w for w, x in zip(words, long, strict=True) if not x])
            rest = iter(np.split(short, np.cumsum(counts)[:-1]))
            parts = [self.merge_long(w) if x else next(rest) for w, x in zip(words, long, strict=True)]
            return np.concatenate(parts), np.array([len(p) for p in parts], dtype=np.int64)
        encoded = [w.encode() for w in words]
        lengths = np.array([len(w) for w in encoded], dtype=np.int64)
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        symbols = self.byte_ids[data]
        owner = np.repeat(np.arange(len(words)), lengths)
        # Of each symbol and the next one of its word.
        rank = np.full(len(data), NO_RANK)
        rank[:-1] = self.byte_ranks[data[:-1].astype(np.int64) << 8 | data[1:]]
        rank[np.cumsum(lengths) - 1] = NO_RANK
        done_owner, done_symbols = [], []
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(rank, first)
            lowest = np.repeat(lowest, np.diff(first, append=len(symbols)))
            ended = lowest == NO_RANK
            done_owner.append(owner[ended])
            done_symbols.append(symbols[ended])
            hit = np.flatnonzero((rank == lowest) & ~ended)
            # In a run such as "aaa" the pairs overlap: every second one merges.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))
            hit = hit[place % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            changed = np.zeros(len(symbols), dtype=bool)
            changed[hit] = True
            keep = ~ended
            keep[hit + 1] = False
            symbols, owner, rank, changed = symbols[keep], owner[keep], rank[keep], changed[keep]
            # A merged symbol makes new pairs with both neighbours.
            changed[:-1] |= changed[1:]
            rank[changed] = NO_RANK
            new = np.flatnonzero(changed[:-1] & (owner[:-1] == owner[1:]))
            rank[new] = self.ranks(symbols[new], symbols[new + 1])
        owner = np.concatenate([*done_owner, np.zeros(0, np.int64)])
        symbols = np.concatenate([*done_symbols, np.zeros(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.bincount(owner, minlength=len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of each text's."""
        pieces, order, per_text = self.pieces(texts)
        data, _ = buffers(texts)
        ids, counts = self.encode_pieces(pieces, check=bool(len(data)) and int(data.max()) >= 0xD4)
        length = counts[order]
        total = np.append(0, np.cumsum(length))
        ids = ids[spread((np.cumsum(counts) - counts)[order], length)]
        return ids, np.diff(total[np.append(0, np.cumsum(per_text))])

    def encode_pieces(self, pieces: list[str], check: bool) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the number of each piece's."""
        flat = self.words(pieces, check)
        index = self.index
        new = [w for w in dict.fromkeys(flat) if w not in index]
        tokens, counts = self.merge(new)
        starts = np.append(self.starts, self.starts[-1] + np.cumsum(counts))
        tokens = np.append(self.tokens, tokens)
        numbers = zip(new, range(len(index), len(index) + len(new)), strict=True)
        if len(index) < KEPT_WORDS:
            index.update(numbers)
            self.tokens, self.starts = tokens, starts
        else:
            index = index | dict(numbers)
        word = np.fromiter(map(index.__getitem__, flat), dtype=np.int64, count=len(flat))
        length = starts[word + 1] - starts[word]
        total = np.append(0, np.cumsum(length))
        gaps = np.flatnonzero(word == index[GAP])
        return tokens[spread(starts[word], length)], np.diff(total[gaps], prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of token ids; bytes that are no UTF-8 become U+FFFD."""
        length = self.piece_length[ids]
        data = self.piece_data[spread(self.piece_start[ids], length)].tobytes()
        total = np.append(0, np.cumsum(length))
        ends = total[np.append(0, np.cumsum(counts))].tolist()
        return [data[a:b].decode(errors="replace") for a, b in zip(ends, ends[1:], strict=False)]


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of all ranges in a row."""
    skip = start - (np.cumsum(length) - length)
    return np.repeat(skip, length) + np.arange(int(length.sum()))


@functools.lru_cache(maxsize=1)
def load(name: str) -> ByteBpe:
    """The tokenizer of a file that Spark has sent to the executors, once per worker."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return ByteBpe(file.read())


def tokenizer_name(docs: DataFrame, path: str) -> str:
    """Send the tokenizer file at ``path`` to the executors; gives its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode(docs: DataFrame, path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as column ``into`` (an array of int).

    ``path`` is a tokenizer file that the driver can read. Ids equal those of the
    tokenizers library without added special tokens; the text of a special token
    gets that token's id. A null text gives an empty array, like an empty one. A
    column that is already named ``into`` is replaced; all others are kept.
    """
    name = tokenizer_name(docs, path)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        bpe, ids, counts = load(name), [np.zeros(0, np.int32)], [np.zeros(1, np.int32)]
        for _, part in text_slices(texts, SLICE_BYTES):
            part_ids, part_counts = bpe.encode(part)
            ids.append(part_ids.astype(np.int32))
            counts.append(part_counts)
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))

    return docs.withColumn(into, ids_of(F.col(text)))


def decode(docs: DataFrame, path: str, ids: str | Column = "ids", into: str = "text") -> DataFrame:
    """Add the text of each array of token ids as column ``into``; null gives an empty text."""
    name = tokenizer_name(docs, path)

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        bpe, out = load(name), []
        for begin in range(0, len(lists), 256):
            part = lists.slice(begin, 256)
            counts = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
            flat = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            out.extend(bpe.decode(flat, counts))
        return pa.array(out, pa.string())

    return docs.withColumn(into, text_of(F.col(ids) if isinstance(ids, str) else ids))
