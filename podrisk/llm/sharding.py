"""Shards of near-equal size that keep equal texts together.

Longest-processing-time scheduling: units of work, largest first, each go to the
shard that is least loaded so far, which a heap gives. A unit is a group of equal
texts. Groups smaller than a fixed share of one shard first join one of a fixed
number of bundles by their hash, so the scheduler sees a bounded number of units
at any corpus size, while every large group is placed on its own.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podrisk.session import write_and_read

# A group is scheduled alone from this share of an even shard on: at most
# UNITS_PER_SHARD groups per shard can be that large.
UNITS_PER_SHARD = 512
# Bytes that a stored row takes beside its text.
ROW_OVERHEAD = 8
# Rows are numbered in cells of about this many.
CELL_ROWS = 4096


def schedule(sizes: list[int], n_shards: int) -> list[int]:
    """The shard of each unit: largest unit first, to the least loaded shard."""
    loads = [(0, shard) for shard in range(n_shards)]
    shards = [0] * len(sizes)
    for unit in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heapq.heappop(loads)
        shards[unit] = shard
        heapq.heappush(loads, (load + sizes[unit], shard))
    return shards


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Put every document into a shard; sizes are near equal and equal texts stay together.

    Returns ``doc_id, size, text_crc32, shard, slot``: ``size`` is the text's UTF-8
    bytes plus 8, ``slot`` numbers the rows of a shard from 0 without gaps. A null
    text counts as no bytes and its checksum is that of the empty text; null texts
    form a group of their own. Repeated rows each get a slot. Only ``doc_id`` and
    ``text`` are read, so other columns don't matter. No documents give no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = write_and_read(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64("text", F.col("text").isNull()).alias("text_hash"),
        ),
        "shard-rows",
    )
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    large = max(1, total // (n_shards * UNITS_PER_SHARD))
    n_bundles = n_shards * UNITS_PER_SHARD

    def bundle():
        return F.pmod(F.xxhash64("text_hash", "text_crc32"), F.lit(n_bundles)).cast("int")

    alone = F.col("size") >= large
    units = (
        rows.groupBy("text_hash", "text_crc32")
        .agg(F.sum("size").alias("size"))
        .groupBy(
            F.when(alone, F.col("text_hash")).alias("text_hash"),
            F.when(alone, F.col("text_crc32")).alias("text_crc32"),
            F.when(~alone, bundle()).alias("bundle"),
        )
        .agg(F.sum("size").alias("size"))
        .orderBy("bundle", "text_hash", "text_crc32")
        .collect()
    )
    shards = schedule([u.size for u in units], n_shards)
    placed = [(u.text_hash, u.text_crc32, u.bundle, s) for u, s in zip(units, shards, strict=True)]
    # Both tables have at most 2 * UNITS_PER_SHARD rows per shard.
    groups = spark.createDataFrame(
        [(h, c, s) for h, c, b, s in placed if b is None],
        "text_hash long, text_crc32 long, group_shard int",
    )
    bundles = spark.createDataFrame(
        [(b, s) for _, _, b, s in placed if b is not None], "bundle int, bundle_shard int"
    )
    n_cells = 1 + n_rows // (n_shards * CELL_ROWS)
    sharded = (
        rows.withColumn("bundle", bundle())
        .join(F.broadcast(groups), ["text_hash", "text_crc32"], "left")
        .join(F.broadcast(bundles), "bundle", "left")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.coalesce("group_shard", "bundle_shard").alias("shard"),
            F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_cells)).alias("cell"),
        )
    )
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        sharded.groupBy("shard", "cell")
        .agg(F.count("*").alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    return sharded.join(cells, ["shard", "cell"]).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("offset") + F.row_number().over(within) - 1).alias("slot"),
    )
