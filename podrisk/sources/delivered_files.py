"""Files that arrive whole, one per row, with their content as text.

Each row is one delivered file, so Spark spreads files over tasks, and a header
is resolved where its file is: no join between header and data lines, and no
pass over the data to learn column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.functions.csv import csv_cells, csv_lines, number
from podrisk.session import broadcast_if_small
from podrisk.sources.risk_csv import EXPORT_COLUMNS, HEADER_LINES, MEASURE_COLUMNS

_WHITE = " \t\r\n"


def _header_names(top: Column, bottom: Column) -> Column:
    """Column names from two header lines: the two cells joined by a space and stripped."""

    def name(cells: Column) -> Column:
        joined = F.concat(F.coalesce(cells["top"], F.lit("")), F.lit(" "), F.coalesce(cells["bottom"], F.lit("")))
        return F.btrim(joined, F.lit(_WHITE))

    return F.transform(F.arrays_zip(top.alias("top"), bottom.alias("bottom")), name)


def scan_export_files(files: DataFrame) -> DataFrame:
    """Every data line of every delivered risk export, with its line number in the file.

    ``files`` has ``delivery_id, export_path, received_at, content``. Columns
    are found by name wherever they stand; of a repeated name the first counts,
    as later ones are named apart. A missing column is null, and so is a
    measure that is not a number. Blank lines count but yield no row; a file
    with nothing under its header, or without content, yields none.
    """
    headed = files.select(
        "export_path", "delivery_id", "received_at", csv_lines(F.col("content")).alias("lines")
    ).select(
        "*",
        csv_cells(F.get("lines", F.lit(0))).alias("top"),
        csv_cells(F.get("lines", F.lit(1))).alias("bottom"),
    )
    named = headed.withColumn("names", _header_names(F.col("top"), F.col("bottom")))
    # Position of each wanted column, from 1; 0 when the file lacks it.
    places = [F.array_position("names", F.lit(name)).cast("int").alias(f"at_{key}")
              for key, name in EXPORT_COLUMNS.items()]
    lines = named.select("export_path", "delivery_id", "received_at", *places,
                         F.posexplode("lines").alias("pos", "line"))
    data = lines.where((F.col("pos") >= HEADER_LINES) & (F.btrim(F.col("line"), F.lit(_WHITE)) != ""))
    cells = data.withColumn("cells", csv_cells(F.col("line")))

    def column(key: str) -> Column:
        text = F.get("cells", F.col(f"at_{key}") - 1)
        return (number(text) if key in MEASURE_COLUMNS else text).alias(key)

    return cells.select(
        "export_path", "delivery_id", "received_at", (F.col("pos") + 1).cast("long").alias("row_no"),
        *[column(key) for key in EXPORT_COLUMNS],
    )


def saved_date(path: str) -> Column:
    """The date that a snapshot file is named by; null if it is named otherwise."""
    stem = F.regexp_extract(F.substring_index(path, "/", -1), r"^(\d{4}-\d{2}-\d{2})\.csv$", 1)
    return F.when(stem != "", F.try_to_date(stem, "yyyy-MM-dd"))


def read_snapshot_files(files: DataFrame) -> DataFrame:
    """Saved wide daily snapshots as one row per file and metric label.

    ``files`` has ``path, content``: a line of labels over a line of values.
    The date is the file's name, ``yyyy-MM-dd.csv``; files named otherwise are
    left out. A blank value is null, a label without a name is skipped, and a
    label that a file lacks has no row there.
    """
    lines = csv_lines(F.col("content"))
    cells = files.select(
        "path",
        saved_date("path").alias("as_of"),
        csv_cells(F.get(lines, F.lit(0))).alias("labels"),
        csv_cells(F.get(lines, F.lit(1))).alias("values"),
    ).where(F.col("as_of").isNotNull())
    long = cells.select("path", "as_of", "values", F.posexplode("labels").alias("pos", "label"))
    return long.where(F.col("label").isNotNull()).select(
        "path", "as_of", "label", number(F.get("values", F.col("pos"))).alias("value"))


def dated_snapshot_files(files: DataFrame) -> DataFrame:
    """Saved snapshots with their ``run`` (the folder) and date; of files with the same path the one with the greatest id."""
    dated = files.select(
        "file_id", "path", "content", saved_date("path").alias("as_of"), F.regexp_extract("path", r"(?s)^(.*)/", 1).alias("run"))
    newest = files.groupBy("path").agg(F.max("file_id").alias("file_id"))
    return dated.where(F.col("as_of").isNotNull()).join(newest, ["path", "file_id"], "left_semi")


def saved_report_cells(files: DataFrame, cells: DataFrame, report_dates: list | None, lag_days: int) -> DataFrame:
    """Every report cell with a saved value, for each run and date that has a snapshot of its own.

    ``files`` is from :func:`dated_snapshot_files`. Current cells take the date's value, prior ones that of
    ``lag_days`` earlier in the same run.
    """
    saved = read_snapshot_files(files).where(F.col("value").isNotNull()).withColumn(
        "run", F.regexp_extract("path", r"(?s)^(.*)/", 1))
    shown = files.select("run", "as_of").distinct()
    if report_dates is not None:
        shown = shown.where(F.col("as_of").isin(report_dates))
    layout = broadcast_if_small(cells.select("cell", "section", "label", "period"))
    lag = F.when(F.col("period") == "prior", lag_days).otherwise(0)
    filled = saved.join(layout, "label").withColumn("as_of", F.date_add("as_of", lag))
    return filled.join(shown, ["run", "as_of"], "left_semi").select(
        "run", "as_of", "cell", "section", "label", "period", "value")
