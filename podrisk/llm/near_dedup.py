"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each distinct shingle of a text sends arrivals of a Poisson process, at a rate of
its count, to random slots of a signature; the earliest arrival in a slot wins it.
Two texts agree in a slot with the probability Jaccard of their shingle counts. A
shingle stops once its next arrival comes later than every slot's winner.

Slots are joined into bands. Texts that share a band are candidates, and the exact
Jaccard of their distinct shingles confirms a link. Linked texts form classes.

A line that one copy repeats many times changes the counts but hardly the distinct
shingles. So texts that repeat shingles also get the bands that they would have if each
shingle occurred once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podrisk.llm.components import components
from podrisk.llm.substring_dedup import repeated_cells, unpacked
from podrisk.llm.words import (
    find_words,
    hash_windows,
    hash_words,
    mix,
    text_of,
    text_slices,
    window_starts,
)
from podrisk.session import write_and_read

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_SLOTS = 5
# A shingle's key holds its text's place in the slice above 52 bits of its hash.
HASH_BITS = np.uint64(52)
RARE_BITS = 28
# Bits that tell for how many of a text's shingles their number is odd.
PARITY_BITS = 1024


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the distinct shingles of each text, and how often each occurs.

    A text of fewer words than a shingle, but at least one, is a single shingle.
    """
    words = find_words(texts)
    hashes, starts = hash_words(words), window_starts(words, size)
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < size))
    owner = np.concatenate([text_of(words, starts), short]).astype(np.uint64)
    values = [hash_windows(hashes, starts, size)]
    values += [hash_windows(hashes, words.first[[i]], int(n[i])) for i in short]
    keys = np.sort(owner << HASH_BITS | np.concatenate(values) >> np.uint64(12))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(first, append=len(keys))


def signatures(keys: np.ndarray, counts: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """The winning shingle of every slot, by text; texts without shingles keep zeros."""
    owner = (keys >> HASH_BITS).astype(np.int64)
    element = keys & np.uint64((1 << 52) - 1)
    weight = counts.astype(float)
    earliest = np.full(n_texts * slots, np.inf)
    winner = np.zeros(n_texts * slots, dtype=np.uint64)
    time, step, take = np.zeros(len(keys)), 0, 1
    while len(owner):
        ticks = np.arange(step + 1, step + take + 1, dtype=np.uint64)
        draw = mix(element[:, None] + ticks * np.uint64(0x9E3779B97F4A7C15))
        wait = -np.log(((draw >> np.uint64(24)) + 0.5) / 2.0**40)
        arrival = time[:, None] + np.cumsum(wait, axis=1) / weight[:, None]
        slot = ((draw & np.uint64(0xFFFFFF)) * np.uint64(slots) >> np.uint64(24)).astype(np.int64)
        slot += owner[:, None] * slots
        np.minimum.at(earliest, slot.ravel(), arrival.ravel())
        row, column = np.nonzero(arrival == earliest[slot])
        winner[slot[row, column]] = element[row]
        latest = earliest.reshape(n_texts, slots).max(axis=1)
        time = arrival[:, -1]
        goes_on = time < latest[owner]
        owner, element, weight, time = (x[goes_on] for x in (owner, element, weight, time))
        step += take
        take = max(1, min(2 * take, (1 << 20) // max(1, len(owner))))
    return winner.reshape(n_texts, slots)


def band_keys(
    keys: np.ndarray, counts: np.ndarray, n_texts: int, bands: int, band_slots: int
) -> np.ndarray:
    """The key of every band, by text."""
    signature = signatures(keys, counts, n_texts, bands * band_slots)
    key = np.tile(np.arange(bands, dtype=np.uint64), (n_texts, 1))
    for i in range(band_slots):
        key = mix(key * np.uint64(31) + signature[:, i::band_slots])
    return key


def band_udf(bands: int, band_slots: int):
    """Number of distinct shingles and the distinct band keys of each text (none without words).

    The keys are those of the counted shingles and those of the distinct ones. Both are
    the same for a text that repeats no shingle.
    """

    @F.arrow_udf("struct<size: int, bands: array<long>>")
    def keys_of(texts: pa.Array) -> pa.Array:
        sizes, held, keys = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
        for _, part in text_slices(texts):
            found, counts = shingles(part)
            owner = (found >> HASH_BITS).astype(np.int64)
            size = np.bincount(owner, minlength=len(part))
            counted = band_keys(found, counts, len(part), bands, band_slots)
            repeats = np.bincount(owner[counts > 1], minlength=len(part)) > 0
            again = repeats[owner]
            place = (np.cumsum(repeats) - 1)[owner[again]].astype(np.uint64)
            once = place << HASH_BITS | found[again] & np.uint64((1 << 52) - 1)
            distinct = counted.copy()
            distinct[repeats] = band_keys(
                once, np.ones(len(once), np.int64), int(repeats.sum()), bands, band_slots
            )
            new = np.hstack([np.ones_like(counted, bool), distinct != counted]) & (size > 0)[:, None]
            sizes.append(size)
            held.append(new.sum(axis=1))
            keys.append(np.hstack([counted, distinct])[new])
        ends = np.cumsum(np.concatenate(held)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))
        size = np.concatenate(sizes)
        return pa.StructArray.from_arrays(
            [pa.array(size.astype(np.int32)), lists], names=["size", "bands"]
        )

    return keys_of


def similar(threshold: float):
    """Of pairs of texts, those whose distinct shingles have a Jaccard of ``threshold`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, left in text_slices(batch.column("text_a"), 1 << 20):
                pairs = batch.slice(begin, len(left))
                (a, _), (b, _) = shingles(left), shingles(pairs.column("text_b"))
                both = np.sort(np.concatenate([a, b]))
                shared = both[1:][both[1:] == both[:-1]]
                common, total = (
                    np.bincount((x >> HASH_BITS).astype(np.int64), minlength=len(left))
                    for x in (shared, both)
                )
                close = common >= threshold * (total - common) - 1e-9
                close &= common > 0
                yield pairs.select(["a", "b"]).filter(pa.array(close))

    return run


def confirmed(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` of document ids whose whole texts are similar."""
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(
        similar(threshold), pairs.select("a", "b").schema
    )


def with_leaders(own: DataFrame) -> DataFrame:
    """Bands of several texts, each with the text that the others are compared with first.

    That is the text whose bands are the most common ones. Where many texts are edited
    copies of one original, the original has most of its bands in common with them, so
    it is found and the copies need not be compared with each other.
    """
    sizes = own.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = write_and_read(own.join(sizes, "band"), "near-bands")
    common = shared.groupBy("node").agg(F.sum("n").alias("common"))
    ranked = shared.join(common, "node")
    leader = F.max_by("node", F.struct("common", -F.col("node"))).alias("leader")
    return shared.drop("n").join(ranked.groupBy("band").agg(leader), "band")


def several_classes(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``groups`` (``band, node`` and others) whose band holds several classes.

    Adds the node's ``class`` and the band's ``largest`` class. Every pair of different
    classes has a text outside the largest one.
    """
    labelled = groups.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    largest = (
        labelled.groupBy("band", "class")
        .agg(F.count("*").alias("n"))
        .groupBy("band")
        .agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("k"))
        .where("k > 1")
        .drop("k")
    )
    return labelled.join(largest, "band")


def rarest_shingles(threshold: float, sketch: Broadcast):
    """Of each text, the shingles of which a similar text must share at least one.

    With all shingles in one fixed order, two sets with a Jaccard of ``threshold`` meet
    within the first ``n - threshold * n + 1`` of each. The order begins with shingles that
    the sketch has counted once. Those can't be shared and are left out; ``held`` is the
    number of the others, which bounds what the text can have in common with any other.
    ``parity`` bounds their difference: each shingle in only one of two texts changes one
    bit at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column("text")):
                keys, _ = shingles(texts)
                owner = (keys >> HASH_BITS).astype(np.int64)
                value = keys & np.uint64((1 << 52) - 1)
                cell = (value >> np.uint64(52 - RARE_BITS)).astype(np.int64)
                twice = unpacked(sketch, 1, RARE_BITS)[0]
                n = np.bincount(owner, minlength=len(texts))
                n_words = np.diff(find_words(texts).first)
                shared = (twice[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                shared |= n_words[owner] < SHINGLE_WORDS
                order = np.argsort(2 * owner + shared, kind="stable")
                rank = np.arange(len(keys)) - np.repeat(np.cumsum(n) - n, n)
                first = n - np.ceil(threshold * n - 1e-9).astype(np.int64) + 1
                kept = order[(rank < first[owner[order]]) & shared[order]]
                held = np.bincount(owner[shared], minlength=len(texts))
                bit = owner * PARITY_BITS + (value & np.uint64(PARITY_BITS - 1)).astype(np.int64)
                odd = np.bincount(bit, minlength=len(texts) * PARITY_BITS) & 1
                longs = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(texts), -1)
                ends = np.arange(len(kept) + 1, dtype=np.int32) * longs.shape[1]
                parity = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(longs[owner[kept]].ravel())
                )
                node = batch.column("node").slice(begin, len(texts)).take(pa.array(owner[kept]))
                yield pa.RecordBatch.from_arrays(
                    [
                        node,
                        pa.array(n[owner[kept]].astype(np.int32)),
                        pa.array(held[owner[kept]].astype(np.int32)),
                        parity,
                        pa.array(value[kept].astype(np.int64)),
                    ],
                    names=["node", "size", "held", "parity", "band"],
                )

    return run


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, band_slots: int = BAND_SLOTS
) -> DataFrame:
    """The class of every document: linked documents share a ``class_id``, their least ``doc_id``.

    Equal texts are linked (null texts and texts without words only to equal ones),
    as are texts whose distinct five-word shingles have a Jaccard of ``similarity``
    or more. Two such texts are compared if they share a band, which a pair right at 0.8
    misses with a chance of 1 in 10,000 by default, and closer ones less often.
    Returns ``doc_id, class_id``, a row for each row of ``docs``. Rows that
    share a ``doc_id`` count as one document; a row without one gets the class of
    its equal texts, or null if none of them has an id. Only ``doc_id`` (a long) and
    ``text`` are read. No documents give no rows.
    """
    keyed = write_and_read(
        docs.select(
            "doc_id",
            F.coalesce(F.md5("text"), F.lit("")).alias("digest"),
            band_udf(bands, band_slots)("text").alias("s"),
        ).select("doc_id", "digest", "s.size", "s.bands"),
        "near-signatures",
    )
    # One node for each distinct text: the least id that has it.
    nodes = keyed.groupBy("digest").agg(F.min("doc_id").alias("node"))
    members = write_and_read(
        keyed.join(nodes, "digest").select("doc_id", "node", "size", "bands"), "near-members"
    )
    own = members.where("doc_id = node").select("node", "size", F.explode("bands").alias("band"))
    shared = write_and_read(with_leaders(own), "near-leaders")
    # The texts to compare grow with the corpus, so neither side is broadcast.
    candidates = shared.select(F.col("node").alias("doc_id")).distinct().hint("merge")
    texts = write_and_read(
        docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi"), "near-texts"
    )

    # First, each text against the leader of each of its bands.
    first = write_and_read(
        shared.where("node <> leader")
        .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
        .distinct(),
        "near-pairs",
    )
    links = write_and_read(confirmed(first, texts, similarity), "near-links")
    classes = components(links)

    # Then the texts of bands that still hold several classes. Two similar texts share
    # one of their rarest shingles, so only texts that do are compared.
    open_texts = several_classes(shared, classes).select(F.col("node").alias("doc_id")).distinct()
    texts = write_and_read(texts.join(open_texts, "doc_id", "left_semi"), "near-texts")
    context = docs.sparkSession.sparkContext
    sketch = context.broadcast(repeated_cells(texts, SHINGLE_WORDS, 1, RARE_BITS))
    rare = write_and_read(
        texts.select(F.col("doc_id").alias("node"), "text").mapInArrow(
            rarest_shingles(similarity, sketch), "node long, size int, held int, parity array<long>, band long"
        ),
        "near-rare",
    )
    mixed = write_and_read(several_classes(rare, classes), "near-mixed")
    a, b = mixed.where("class <> largest").alias("a"), mixed.alias("b")
    common, sizes = F.least("a.held", "b.held"), F.col("a.size") + F.col("b.size")
    differ = F.expr(
        """aggregate(zip_with(a.parity, b.parity, (x, y) -> bit_count(x ^ y)), 0, (s, n) -> s + n)"""
    )
    rest = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.class") != F.col("b.class")))
        .where(common >= similarity * (sizes - common) - 1e-9)
        .where(differ <= (1 - similarity) / (1 + similarity) * sizes + 1e-9)
        .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
        .distinct()
        .join(first, ["a", "b"], "left_anti")
    )
    rest = write_and_read(rest, "near-rest")
    if not rest.isEmpty():
        more = write_and_read(confirmed(rest, texts, similarity), "near-links")
        classes = components(links.union(more))
    return members.join(classes, "node", "left").select(
        "doc_id", F.coalesce("class", "node").alias("class_id")
    )


def keep_one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the least id.

    Different texts that share an id are judged one by one. Of rows that repeat an id and its text, one
    stays. Rows without an id stay.
    """
    # One positive number for each id and text.
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    identified = docs.where("doc_id IS NOT NULL")
    texts = identified.select(key.alias("doc_id"), "text")
    classes = near_duplicate_classes(texts, similarity).distinct().toDF("key", "class")
    ids = identified.select(key.alias("key"), F.col("doc_id").alias("id"))
    kept = write_and_read(
        ids.join(classes, "key").groupBy("class").agg(F.min(F.struct("id", "key")).alias("least")).select("least.key"),
        "near-kept",
    )
    rows = identified.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    one = rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
    return one.union(docs.where("doc_id IS NULL"))
