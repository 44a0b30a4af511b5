"""Scan of delivered risk export CSV files into the loaded-lines layout.

A delivered export has a two-row header: the column name is the two cells of
its position joined by a space (blank cells skipped) and stripped, and a name
that repeats gets ``_1``, ``_2``... in column order. Data starts on line 3.
Column positions differ between files, so names are resolved per file.

The result has the columns of the loaded-lines table: export_path (relative to
the scanned root), delivery_id, received_at, row_no, the five hierarchy parts
as text and the four measures as doubles (null when blank or not a number).
One scan of one folder is one delivery of each file in it: ``received_at`` is
the file's modification time and ``delivery_id`` a hash of path and time.

Scale notes. Lines are numbered without putting a file into one task: each
(file, split) counts its lines, a running sum over that small table gives each
split's first line number, and the lines add their position in the split.
Headers are two lines per file; the name-to-position table has one row per
file and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podrisk.session import broadcast_if_small

# Header names of the exported columns, as the export writes them.
EXPORT_COLUMNS = {
    "pod": "Pod(L2)",
    "book": "Book(L3)",
    "underlier": "Underlier",
    "strategy": "Desk Strategy",
    "ticker": "Ticker",
    "delta": "Delta",
    "gamma": "$Gamma",
    "vega": "$Vega",
    "price": "Price",
}
MEASURE_COLUMNS = ("delta", "gamma", "vega", "price")
HEADER_LINES = 2
# Per-file tables (split offsets, header maps) broadcast while at most this many rows.
MAX_FILES = 100_000


def _decoded_path(path: Column) -> Column:
    """The file path as text: percent escapes decoded, a literal '+' kept."""
    return F.url_decode(F.regexp_replace(path, r"\+", "%2B"))


def numbered_lines(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every line of every matching file under ``root`` with its 1-based line number.

    Columns: file (decoded path), modified_at, line_no, value.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
        .text(root)
        .select(
            _decoded_path(F.col("_metadata.file_path")).alias("file"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_id"),
            "value",
        )
    )
    # Lines of one (file, split) are read by one task, in order, so their ids
    # are consecutive; the split's first line number comes from the counts.
    blocks = raw.groupBy("file", "block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = raw.join(broadcast_if_small(offsets, MAX_FILES), ["file", "block"], "inner")
    return numbered.select(
        "file", "modified_at",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "value",
    )


def csv_fields(value: Column, width: int) -> Column:
    """A CSV line as an array of ``width`` text cells (quotes honoured, blanks null)."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(value, schema, {"mode": "PERMISSIVE"})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def header_positions(lines: DataFrame, width: int) -> DataFrame:
    """Per file, a map from resolved column name to its 0-based position."""
    head = lines.where(F.col("line_no") <= HEADER_LINES).select(
        "file", "line_no", F.posexplode(csv_fields(F.col("value"), width)).alias("pos", "cell"))
    cells = head.groupBy("file", "pos").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("cell"))).alias("top"),
        F.max(F.when(F.col("line_no") == 2, F.col("cell"))).alias("bottom"),
    )
    blank_to_null = [F.when(F.btrim(c) != "", c) for c in (F.col("top"), F.col("bottom"))]
    name = F.btrim(F.concat_ws(" ", *blank_to_null))
    named = cells.select("file", "pos", name.alias("name")).where(F.col("name") != "")
    seen = Window.partitionBy("file", "name").orderBy("pos")
    repeat = F.row_number().over(seen) - 1
    resolved = named.select(
        "file", "pos",
        F.when(repeat == 0, F.col("name")).otherwise(F.concat_ws("_", F.col("name"), repeat.cast("string")))
        .alias("name"),
    )
    return resolved.groupBy("file").agg(F.map_from_entries(F.collect_list(F.struct("name", "pos"))).alias("cols"))


def scan_risk_exports(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Delivered risk export files under ``root`` as loaded lines."""
    lines = numbered_lines(spark, root, glob)
    # Widest header in cells; commas inside quotes only over-count, which
    # adds trailing null cells.
    width = lines.where(F.col("line_no") <= HEADER_LINES).agg(
        F.max(F.size(F.split(F.col("value"), ",", -1)))).first()[0]
    if width is None:
        return spark.createDataFrame(
            [], "export_path string, delivery_id bigint, received_at timestamp, row_no bigint, "
                "pod string, book string, underlier string, strategy string, ticker string, "
                "delta double, gamma double, vega double, price double")
    positions = broadcast_if_small(header_positions(lines, width), MAX_FILES)
    body = lines.where(F.col("line_no") > HEADER_LINES).join(positions, "file", "inner")
    cells = body.select("file", "modified_at", "line_no", "cols", csv_fields(F.col("value"), width).alias("f"))

    def column(key: str) -> Column:
        pos = F.element_at(F.col("cols"), F.lit(EXPORT_COLUMNS[key]))
        text = F.when(pos.isNotNull(), F.get(F.col("f"), pos))
        if key not in MEASURE_COLUMNS:
            return text
        number = text.try_cast("double")
        return F.when(~F.isnan(number), number)

    base = root.rstrip("/") + "/"
    relative = F.when(F.col("file").contains(base), F.substring_index(F.col("file"), base, -1))
    return cells.select(
        F.coalesce(relative, F.col("file")).alias("export_path"),
        F.xxhash64(F.col("file"), F.col("modified_at")).alias("delivery_id"),
        F.col("modified_at").alias("received_at"),
        F.col("line_no").alias("row_no"),
        *[column(k).alias(k) for k in EXPORT_COLUMNS],
    )
