"""Read-back of daily snapshots saved as wide CSV files, one file per date.

Each file holds a header line of metric labels and one line of values; the
labels differ between days (sparse metrics come and go), so every file's header
is resolved on its own and the values are unpivoted to (as_of, label, value).
The date is the first eight digits of the file path, read as ``ddMMyyyy``.
Columns with a blank header (a saved row index) are skipped; a blank or
non-numeric value is null.

Scale notes. Lines are numbered per file split without reading a file in one
task (see :func:`numbered_lines`); the header table has one row per file and
column and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podrisk.functions import ddmmyyyy_date, first_eight_digits
from podrisk.session import broadcast_if_small
from podrisk.sources.risk_csv import csv_fields, numbered_lines

# Header cells (files x labels) broadcast while at most this many; beyond, a shuffle join.
MAX_HEADER_CELLS = 1_000_000

SNAPSHOT_SCHEMA = "as_of date, label string, value double"


def read_wide_snapshots(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every saved wide snapshot under ``root`` as long rows (as_of, label, value)."""
    lines = numbered_lines(spark, root, glob)
    width = lines.where(F.col("line_no") == 1).agg(
        F.max(F.size(F.split(F.col("value"), ",", -1)))).first()[0]
    if width is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    header = (
        lines.where(F.col("line_no") == 1)
        .select("file", F.posexplode(csv_fields(F.col("value"), width)).alias("pos", "label"))
        .where(F.col("label").isNotNull() & (F.btrim(F.col("label")) != ""))
    )
    cells = lines.where(F.col("line_no") > 1).select(
        "file", F.posexplode(csv_fields(F.col("value"), width)).alias("pos", "cell"))
    joined = cells.join(broadcast_if_small(header, MAX_HEADER_CELLS), ["file", "pos"], "inner")
    number = F.col("cell").try_cast("double")
    return joined.select(
        ddmmyyyy_date(first_eight_digits(F.col("file"))).alias("as_of"),
        F.col("label"),
        F.when(~F.isnan(number), number).alias("value"),
    )
