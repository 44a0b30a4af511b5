"""Copies of loaded tables that take in only what is new, in the layout that the jobs read.

A loaded table grows by files. Each call looks at the listing of its files, reads those that no
earlier call has read, and adds their rows as one more run. A run counts once its files
are recorded, so one that stopped halfway is never read. If a file that was read has been replaced or
removed since, the copy begins anew in the next generation.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podrisk.functions import ddmmyyyy_date, first_eight_digits
from podrisk.session import read_table, write_and_read
from podrisk.sources.sinks import store_of

RECORD_SCHEMA = "generation int, path string, modified timestamp, length long, run string"
FILE = ["path", "modified", "length"]


def listed_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, modified, length`` of every file under ``path``; no file is opened."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return listing.select("path", F.col("modificationTime").alias("modified"), "length")


def landed_table(spark: SparkSession, data_dir: str, name: str, store: str,
                 shape: Callable[[DataFrame], DataFrame], by: str | None = None) -> DataFrame:
    """The rows of a loaded table as ``shape`` makes them, partitioned ``by`` a column.

    ``shape`` is applied to the rows of new files only, so it must treat each row on its own.
    """
    root = store_of(spark, data_dir, store)
    record = f"{root}/files"
    # An empty write makes the folder, so that reading works before the first run.
    spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(record)
    seen = spark.read.schema(RECORD_SCHEMA).parquet(record)
    now = write_and_read(listed_files(spark, os.path.join(data_dir, f"{name}.parquet")), "listed-files")
    generation = seen.agg(F.max("generation")).first()[0] or 0
    current = seen.where(F.col("generation") == generation)
    if not current.join(now, FILE, "left_anti").isEmpty():
        generation += 1
        current = current.limit(0)
    source = read_table(spark, data_dir, name)
    new = now.join(current, FILE, "left_anti")
    if not new.isEmpty():
        # Later runs read few files; the first one reads the whole table.
        rows = source if current.isEmpty() else spark.read.schema(source.schema).parquet(
            *[r.path for r in new.select("path").collect()])
        run = uuid.uuid4().hex[:12]
        shaped = shape(rows)
        writer = shaped.hint("rebalance", by).write.partitionBy(by) if by else shaped.write
        writer.parquet(f"{root}/{generation}/run={run}")
        new.select(F.lit(generation).alias("generation"), *FILE, F.lit(run).alias("run")).coalesce(1).write.mode(
            "append").parquet(record)
    recorded = spark.read.schema(RECORD_SCHEMA).parquet(record).where(F.col("generation") == generation)
    runs = [f"{root}/{generation}/run={r.run}" for r in recorded.select("run").distinct().collect()]
    shaped = shape(source)
    return spark.read.schema(shaped.schema).option("basePath", f"{root}/{generation}").parquet(*runs).select(
        *shaped.columns)


def lines_of_dates(spark: SparkSession, data_dir: str, dates: Iterable[date]) -> DataFrame:
    """Loaded export lines of the given dates, from a copy by date of which no other date is read."""
    dated = lambda lines: lines.withColumn("as_of", ddmmyyyy_date(first_eight_digits(F.col("export_path"))))
    lines = landed_table(spark, data_dir, "risk_lines", "lines_by_date", dated, by="as_of")
    return lines.where(F.col("as_of").isin(list(dates))).drop("as_of")
