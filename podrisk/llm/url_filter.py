"""URL filter lists as cascades of Bloom filters, which answer exactly and need no join.

The first filter of a cascade holds the listed keys. It also lets a few others pass.
Those among all keys of the corpus go into the second filter, the listed keys that
this one lets pass by mistake into the third, and so on until none is left. A key of
the corpus is listed if the first filter that does not hold it comes at an even place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.session import write_and_read

HASHES = 3
# Bits for each key of a filter: enough for about one false positive in 50.
BITS_PER_KEY = 12


def bit_places(key: Column, level: int, n_bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(n_bits)) for i in range(hashes)]


class Cascade:
    """Exact membership for the keys that the cascade was built over."""

    def __init__(self, keys: DataFrame):
        """``keys`` has ``key`` and ``listed``: every key that will be asked for, once.

        The first filter lets about as many other keys pass as there are listed ones. It
        takes a hash more each time that the others double, so what is sent to the tasks
        grows with the lists, and only with the logarithm of the other keys.
        """
        self.filters: list[bytes] = []
        self.hashes: list[int] = []
        inside, outside = keys.where("listed").select("key"), keys.where("NOT listed").select("key")
        others = outside.count()
        while n := inside.count():
            # Half of a filter's bits are set at most, so each hash halves what passes.
            self.hashes.append(HASHES if self.filters else max(HASHES, math.ceil(math.log2(max(1, others / n)))))
            self.filters.append(self.build(inside, len(self.filters), n))
            passed = outside.where(self.holds(F.col("key"), len(self.filters) - 1))
            inside, outside = write_and_read(passed, "filter-keys"), inside

    def build(self, keys: DataFrame, level: int, n: int) -> bytes:
        """The bits of a filter that holds ``n`` keys."""
        hashes = self.hashes[level]
        n_words = math.ceil(n * max(BITS_PER_KEY, hashes / math.log(2)) / 64)
        places = F.array(*bit_places(F.col("key"), level, 64 * n_words, hashes))
        words = (
            keys.select(F.explode(places).alias("place"))
            .groupBy(F.expr("place div 64").alias("i"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS INT))")).alias("word"))
        )
        bits = bytearray(8 * n_words)
        for row in words.collect():
            bits[8 * row.i : 8 * row.i + 8] = row.word.to_bytes(8, "little", signed=True)
        return bytes(bits)

    def holds(self, key: Column, level: int) -> Column:
        """Whether one filter holds a key, rightly or by mistake."""
        bits = self.filters[level]
        found = F.lit(True)
        for place in bit_places(key, level, 8 * len(bits), self.hashes[level]):
            byte = F.substring(F.lit(bits), F.floor(place / 8).cast("int") + 1, F.lit(1))
            value = F.conv(F.hex(byte), 16, 10).cast("long")
            found &= F.getbit(value, (place % 8).cast("int")) == 1
        return found

    def lists(self, key: Column) -> Column:
        """Whether a key of the corpus is listed."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(~self.holds(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host (its Latin letters in lower case) and path; both empty without a ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = [F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], CAPITALS, SMALL), parts[1]


# A host with each of its parent domains, and the folders that a path lies in.
DOMAINS = """transform(sequence(1, size(split(host, '[.]'))), i ->
    array_join(slice(split(host, '[.]'), i, 1000000), '.'))"""
FOLDERS = """CASE WHEN path LIKE '/%' THEN transform(
    sequence(1, least({depth}, size(split(path, '/')) - 1)), i ->
    concat(array_join(slice(split(path, '/'), 1, i), '/'), '/')) ELSE array() END"""
KEYS = """transform(array_sort(flatten(transform(domains, d -> transform(folders, f ->
    struct(-length(d) - length(f) AS n, -length(d) AS h, concat(d, f) AS key))))), x -> x.key)"""


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """Allow or block every page by its url.

    ``rules`` has ``rule`` (a host and a folder, such as ``example.com/en/``) and
    ``verdict`` (allow or block), each rule once. A rule holds for its host and all
    subdomains if the url's path lies in the folder; the longest that holds decides.
    Without one, a page is blocked if its host or a parent domain is in ``blocked``
    (``host``), and else allowed.

    Returns ``page_id, host, path, rule, verdict``, a row for each page. A null url, or
    one without ``://``, has an empty host and path, and is allowed. Null rules and
    hosts are ignored, and so are other columns. No pages give no rows.
    """
    rules = rules.select("rule", "verdict").dropna()
    depth = rules.agg(F.max(F.size(F.split("rule", "/")) - 1)).first()[0] or 1
    host, path = split_url()
    pages = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumns({"domains": F.expr(DOMAINS), "folders": F.expr(FOLDERS.format(depth=depth))})
        .withColumn("keys", F.expr(KEYS))
    )

    def cascade(asked: str, listed: DataFrame) -> Cascade:
        every = pages.select(F.explode(asked).alias("key"), F.lit(False).alias("listed")).union(
            listed.select("*", F.lit(True))
        )
        keys = every.groupBy("key").agg(F.max("listed").alias("listed"))
        return Cascade(write_and_read(keys, "filter-keys"))

    ruled = cascade("keys", rules.select("rule"))
    banned = cascade("domains", blocked.select("host").dropna())
    blocks = Cascade(rules.select(F.col("rule").alias("key"), (F.col("verdict") == "block").alias("listed")))
    judged = pages.withColumn("rule", F.get(F.filter("keys", ruled.lists), F.lit(0)))
    by_host = F.exists("domains", banned.lists)
    block = F.when(F.col("rule").isNull(), by_host).otherwise(blocks.lists(F.col("rule")))
    return judged.select(
        "page_id", "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict")
    )
