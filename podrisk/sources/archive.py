"""The valuation archive: which workbooks to read, their dates, and their decoded rows.

The archive listing has one row per file under the archive root
(``<root>/<book>/YYYY/MM/DD/<folder>/<name>``). Workbooks are selected on the
listing alone (folder, name pattern, file-name date) before any sheet row is
touched, so pruning happens on a table of files, not of rows. Decoded sheet
rows are then joined to the selected files by ``file_id``; the file side is a
per-file table and is broadcast after a size check.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.functions import clean_header, date_from_dir_parts, date_from_filename as _fn_date
from podrisk.session import broadcast_if_small

MAX_BROADCAST_FILES = 1_000_000


def _file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def sheet_name_prefix(sample: str) -> str:
    """The sample workbook name up to and including its last ' - '."""
    cut = sample.rfind(" - ")
    return sample[: cut + 3] if cut >= 0 else ""


def _quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def discover_sheet_files(archive: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Workbooks of the archive: under a 'frontpages' folder, named prefix + 8 digits + '.xlsx'."""
    parts = F.split(F.col("path"), "/", -1)
    folders = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    in_frontpages = F.exists(folders, lambda d: d.contains("frontpages"))
    pattern = "^" + _quote(sheet_name_prefix(cfg.sample_sheet_name)) + r"\d{8}\.xlsx$"
    name = _file_name(F.col("path"))
    return archive.where(in_frontpages & name.rlike(pattern)).select(
        "file_id", "path", name.alias("file_name")
    )


def date_from_filename(archive: DataFrame) -> DataFrame:
    """The date written in each archive file's name."""
    name = _file_name(F.col("path"))
    return archive.select("file_id", name.alias("file_name"), _fn_date(name).alias("file_date"))


def date_from_directory(archive: DataFrame) -> DataFrame:
    """Each archive file's date from the year, month and day folders above its own folder."""
    return archive.select("file_id", date_from_dir_parts(F.col("path")).alias("dir_date"))


def filter_start_date(archive: DataFrame, cfg: RiskConfig = DEFAULT,
                      start_date: date | None = None) -> DataFrame:
    """Discovered workbooks whose file-name date parses and is on or after ``start_date``.

    The file-name date filters; the folder date is carried as the label.
    """
    start = start_date or cfg.start_date
    found = discover_sheet_files(archive, cfg)
    dated = found.select(
        "file_id", "path",
        _fn_date(F.col("file_name")).alias("file_date"),
        date_from_dir_parts(F.col("path")).alias("dir_date"),
    )
    return dated.where(F.col("file_date").isNotNull() & (F.col("file_date") >= F.lit(start)))


def _cell(header: str) -> Column:
    """The value of the first cell with exactly this header, else null."""
    hits = F.filter(F.col("cells"), lambda c: c["header"] == F.lit(header))
    return F.get(hits, 0)["value"]


def sheet_metrics(sheet_lines: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Sheet rows with only the two metrics of all their cells."""
    return sheet_lines.select(
        "file_id", "row_no", "ticker",
        _cell(cfg.market_value_header).alias("market_value"),
        _cell(cfg.price_header).alias("reference_price"),
    )


def ingest_valuation_archive(selected: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rows of every selected workbook with a valid folder date, dated; ``metrics`` is from :func:`sheet_metrics`."""
    files = broadcast_if_small(
        selected.where(F.col("dir_date").isNotNull()).select(
            "file_id", F.col("dir_date").alias("as_of"), "file_date", F.col("path").alias("source")
        ),
        MAX_BROADCAST_FILES,
    )
    return metrics.join(files, "file_id", "inner").select(
        "as_of", "file_date", "source", "file_id", "row_no", "ticker", "market_value", "reference_price")


def quarantined_workbooks(selected: DataFrame) -> DataFrame:
    """Selected workbooks whose folder date is invalid; their rows are not ingested."""
    return selected.where(F.col("dir_date").isNull())


def metric_catalog(archive: DataFrame, sheet_lines: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every header of the discovered workbooks with the dates and number of sheets carrying it."""
    files = broadcast_if_small(
        discover_sheet_files(archive, cfg).select(
            "file_id", date_from_dir_parts(F.col("path")).alias("dir_date")
        ),
        MAX_BROADCAST_FILES,
    )
    # Joined first, so that only the headers of these workbooks are shuffled.
    headers = (
        sheet_lines.join(files, "file_id", "inner")
        .select("file_id", "dir_date", F.explode(F.array_distinct(F.col("cells.header"))).alias("header"))
        .where(F.col("header").isNotNull())
        .distinct()
    )
    return headers.groupBy("header").agg(
        F.min("dir_date").alias("first_date"), F.max("dir_date").alias("last_date"),
        F.count(F.lit(1)).alias("sheets"))


def clean_metric_names(sheet_lines: DataFrame) -> DataFrame:
    """Every distinct sheet header with its normalised form."""
    headers = (
        sheet_lines.select(F.explode(F.array_distinct(F.col("cells.header"))).alias("header"))
        .where(F.col("header").isNotNull()).distinct()
    )
    return headers.select("header", clean_header(F.col("header")).alias("cleaned"))
