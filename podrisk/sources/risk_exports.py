"""Ingest of risk export lines.

A risk export is a flattened position tree, one CSV per as-of date, possibly
split into shards and possibly delivered again with corrections. The loaded
lines table holds every line of every delivery; this module reduces it to the
current state: the latest delivery of each file, each line once, dated by the
digits in the file's path, hierarchy text normalised.

Scale notes. The latest delivery is chosen by a per-file aggregate (one row per
file, partial aggregation map-side), joined back as a broadcast after its row
count has been checked against a bound. Lines of the same file never need
to meet in one task, so a file holding a third of all rows does not skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podrisk.session import broadcast_if_small, materialize, write_and_read
from podrisk.functions import (
    clean_part,
    ddmmyyyy_date,
    first_eight_digits,
    hierarchy_level,
)

HIERARCHY = ("pod", "book", "underlier", "strategy", "ticker")
MEASURES = ("delta", "gamma", "vega", "price")

# Bits reserved for the line number inside the per-date line sequence.
_ROW_BITS = 40

INGEST_COLUMNS = (
    "as_of", "export_path", "row_no", "delivery_id",
    *HIERARCHY, "level", *MEASURES,
)


def date_from_path_digits(lines: DataFrame) -> DataFrame:
    """One row per distinct export path with the date in its first eight digits."""
    paths = lines.select("export_path").distinct()
    digits = first_eight_digits(F.col("export_path"))
    return (
        paths.withColumn("digits", digits)
        .withColumn("as_of", ddmmyyyy_date(F.col("digits")))
        .withColumn("valid", F.col("as_of").isNotNull())
        .select("export_path", "digits", "as_of", "valid")
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Per export path: its latest delivery, its date and its rank among the date's files.

    Latest is the greatest ``received_at``, ties broken by the greatest
    ``delivery_id``. ``file_rank`` orders the files of one as-of date by path in
    binary order; with ``row_no`` it gives each line a sortable sequence number.
    ``lines`` counts the loaded lines of the delivery, and ``shares`` is the number of parts into which the lines of
    the date are dealt.
    One row per file: bounded by the number of files, not lines.
    """
    # One row per (file, delivery): a hash aggregate on a numeric buffer,
    # combined map-side, so the window below sees deliveries, not lines.
    deliveries = lines.groupBy("export_path", "delivery_id").agg(
        F.max("received_at").alias("received_at"), F.count("*").alias("lines"))
    newest_first = Window.partitionBy("export_path").orderBy(F.desc("received_at"), F.desc("delivery_id"))
    latest = deliveries.withColumn("_n", F.row_number().over(newest_first)).where(F.col("_n") == 1)
    dated = latest.select(
        "export_path", "delivery_id",
        ddmmyyyy_date(first_eight_digits(F.col("export_path"))).alias("as_of"), "lines",
    )
    by_date = Window.partitionBy("as_of")
    return dated.withColumn("file_rank", F.row_number().over(by_date.orderBy("export_path")).cast("long")).withColumn(
        "shares", F.ceil(F.sum("lines").over(by_date) / SHARE_LINES))


# Lines of one date that are dealt to one task together. There are as many tasks as
# such shares in all lines, so that a task stays as small when the table grows.
SHARE_LINES = 125_000


# Files are broadcast to the line scan while there are at most this many.
MAX_BROADCAST_FILES = 500_000


def dated_files(lines: DataFrame) -> DataFrame:
    """The latest delivery of every file with a valid date, computed once and checkpointed.

    One row per file. It is written as a table rather than checkpointed: a
    checkpoint keeps the constraints of its plan, from which the optimizer would
    re-derive the date for every line of the scan joined to it. Lines get their
    date from this table only.
    """
    # The date filter is applied to the written table: on the plan that builds
    # it, the optimizer would push it through the windows and the aggregate
    # (the date depends on the grouping key only) into the scan of the lines.
    files = write_and_read(latest_deliveries(lines), "dated_files")
    return files.where(F.col("as_of").isNotNull())


def known_states(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The states of every date, a new one beginning whenever a delivery arrives, and when each delivery was current.

    A state has the struct ``as_of``: the date, the number of the ``state`` from 1, its begin ``known_at`` and the
    begin of the ``next`` one. The deliveries have the columns of :func:`dated_files` and serve in its place, one row each,
    with ``as_of`` holding the date, the ``file_rank`` and the states from ``since`` to before ``until`` in which the
    delivery was the latest of its file. The windows see deliveries, not lines.
    """
    arrived = lines.groupBy("export_path", "delivery_id").agg(F.max("received_at").alias("arrived"))
    of_date = Window.partitionBy("as_of")
    deliveries = write_and_read(arrived, "arrivals").withColumn(
        "as_of", ddmmyyyy_date(first_eight_digits(F.col("export_path")))).where(F.col("as_of").isNotNull()).withColumn(
        "state", F.dense_rank().over(of_date.orderBy("arrived")))
    of_file = Window.partitionBy("export_path").orderBy("arrived", "delivery_id")
    held = deliveries.select(
        "export_path", "delivery_id", "as_of", F.col("state").alias("since"),
        F.coalesce(F.lead("state").over(of_file), F.max("state").over(of_date) + 1).alias("until"),
        F.dense_rank().over(of_date.orderBy("export_path")).cast("long").alias("file_rank"),
    ).where(F.col("since") < F.col("until"))
    current = held.select("export_path", "delivery_id", F.struct("as_of", "file_rank", "since", "until").alias("as_of"), "file_rank")
    states = deliveries.select("as_of", "state", F.col("arrived").alias("known_at")).distinct().withColumn(
        "next", F.lead("known_at").over(of_date.orderBy("state")))
    return (write_and_read(states.select(F.struct("as_of", "state", "known_at", "next").alias("as_of")), "known_states"),
            write_and_read(current, "current_deliveries"))


def current_lines(lines: DataFrame, measures=MEASURES, trim: bool = True,
                  dedupe: bool = True, files: DataFrame | None = None) -> DataFrame:
    """Lines of the latest delivery of each file, each line once, text normalised.

    Returns the ingest columns plus ``line_seq``: a number that orders the
    lines of one as-of date by (export_path, row_no). Lines of files without a
    valid date are left out here (see :func:`quarantined_lines`).
    ``trim=False`` keeps surrounding spaces, as the compat roll-up needs.
    ``dedupe=False`` skips removing identical copies of a line; consumers that
    take first values per path are insensitive to copies and save a shuffle.
    ``files`` is the result of :func:`dated_files` when the caller has it.
    """
    dated = files if files is not None else dated_files(lines)
    latest = broadcast_if_small(dated, MAX_BROADCAST_FILES)
    share = [F.pmod(F.xxhash64("export_path", "row_no"), F.col("shares")).alias("share")] if dedupe else []
    kept = lines.join(latest, ["export_path", "delivery_id"], "inner")
    parts = {c: clean_part(F.col(c), trim) for c in HIERARCHY}
    seq = F.shiftleft(F.col("file_rank"), _ROW_BITS) + F.col("row_no")
    selected = kept.select(
        "as_of", "export_path", "row_no", "delivery_id",
        *[parts[c].alias(c) for c in HIERARCHY],
        *[F.col(m) for m in measures],
        seq.alias("line_seq"), *share,
    )
    # Identical copies of a line within a delivery count once. Copies are rare, so lines are
    # dealt first and compared after: no task holds all the lines that it scans. The
    # shares keep a date together for the writers and split a large one.
    deduped = selected
    if dedupe:
        tasks = math.ceil((dated.agg(F.sum("lines")).first()[0] or 0) / SHARE_LINES)
        dealt = selected.repartition(tasks, "as_of", "share") if tasks > 1 else selected.repartition("as_of", "share")
        deduped = dealt.distinct().drop("share")
    level = hierarchy_level(*[F.col(c) for c in HIERARCHY])
    return deduped.withColumn("level", level)


def ingest_risk_exports(lines: DataFrame, measures=MEASURES, trim: bool = True,
                        dedupe: bool = True, files: DataFrame | None = None) -> DataFrame:
    """The clean, dated export lines: latest delivery only, invalid dates left out."""
    current = current_lines(lines, measures, trim, dedupe, files)
    cols = [c for c in INGEST_COLUMNS if c in current.columns] + ["line_seq"]
    return current.select(*cols)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Loaded lines whose file path holds no valid date; they never reach the roll-up."""
    digits = first_eight_digits(F.col("export_path"))
    return lines.where(ddmmyyyy_date(digits).isNull())


def export_dates(current: DataFrame) -> DataFrame:
    """The distinct as-of dates of the ingested lines."""
    return current.select("as_of").distinct()


def folder_of(path: str) -> Column:
    """A path up to its last slash; empty without one."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def export_coverage(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Of each folder and working day, whether its exports are there, when they came and how complete they are.

    ``current`` are the ingested lines. Days run from a folder's first export to the last of all; weekend days count if
    they have exports. ``usual_lines`` is the median of the folder's earlier days. The windows see one
    row per folder and day.
    """
    held = materialize(
        current.groupBy(folder_of("export_path").alias("folder"), "as_of").agg(F.count("*").alias("lines")))
    delivered = (
        lines.groupBy("export_path", "delivery_id").agg(F.min("received_at").alias("received_at"))
        .withColumn("as_of", ddmmyyyy_date(first_eight_digits(F.col("export_path")))).where(F.col("as_of").isNotNull())
        .groupBy(folder_of("export_path").alias("folder"), "as_of")
        .agg(F.count_distinct("delivery_id").alias("deliveries"), F.min("received_at").alias("first_received"))
    )
    last = held.agg(F.max("as_of").alias("last"))
    days = held.groupBy("folder").agg(F.min("as_of").alias("first")).join(F.broadcast(last)).select(
        "folder", F.explode(F.sequence("first", "last")).alias("as_of"))
    known = days.join(held, ["folder", "as_of"], "left").where(F.col("lines").isNotNull() | (F.weekday("as_of") < 5))
    earlier = Window.partitionBy("folder").orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    ranked = F.sort_array(F.collect_list("lines").over(earlier))
    n = F.size("before")
    middle = lambda i: F.get("before", F.floor(i).cast("int"))
    usual = F.when(n > 0, (middle((n - 1) / 2) + middle(n / 2)) / 2)
    found = F.col("lines").isNotNull()
    return known.withColumn("before", ranked).join(delivered, ["folder", "as_of"], "left").select(
        "folder", "as_of", found.alias("found"), F.coalesce("lines", F.lit(0)).alias("lines"),
        usual.cast("double").alias("usual_lines"),
        F.when(found, F.col("deliveries")).otherwise(0).alias("deliveries"),
        F.when(found, F.col("first_received")).alias("first_received"))
