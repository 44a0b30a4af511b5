"""Valuation-archive jobs: workbook discovery, ingest and the ticker-group time series.

The data folder holds ``archive_files`` (the archive listing) and
``sheet_lines`` (decoded rows of each workbook's first sheet). Workbooks are
chosen on the listing; only their rows are read.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.operators import valuation as V
from podrisk.session import materialize, read_table
from podrisk.sources import archive as A
from podrisk.sources.landing import landed_table
from podrisk.sources.sinks import store_of
from podrisk.sources.versions import write_version


@dataclass
class ValuationPlan:
    archive: DataFrame
    sheet_lines: DataFrame
    selected: DataFrame
    rows: DataFrame
    cfg: RiskConfig

    @property
    def ingested(self) -> DataFrame:
        """The selected workbooks' rows with the two metrics: a scan of the landed rows."""
        return self.rows

    @cached_property
    def files(self) -> DataFrame:
        return materialize(V.workbook_files(self.ingested))

    @property
    def lookup(self) -> DataFrame:
        return V.lookup_ticker_metric(self.ingested)

    @property
    def firsts(self) -> DataFrame:
        return V.distinct_in_order(self.ingested)

    @property
    def section(self) -> DataFrame:
        return V.section_between_markers(self.firsts, self.cfg)

    @property
    def groups(self) -> DataFrame:
        return V.classify_ticker_group(self.section, self.files, self.cfg)

    @cached_property
    def group_series(self) -> DataFrame:
        return materialize(V.ticker_group_series(self.groups, self.lookup, self.files, self.cfg))

    @cached_property
    def price_series(self) -> DataFrame:
        return materialize(V.reference_price_series(self.ingested, self.files, self.cfg))


def valuation_plan(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT,
                   start_date: date | None = None, only: list[date] | None = None) -> ValuationPlan:
    """The shared plan over the archive, for all dates or ``only`` some.

    The two metrics are taken out of the sheet rows once, when their file is first seen.
    """
    archive = read_table(spark, data_dir, "archive_files")
    sheet_lines = read_table(spark, data_dir, "sheet_lines")
    selected = A.filter_start_date(archive, cfg, start_date)
    if only is not None:
        selected = selected.where(F.col("dir_date").isin(only))
    headers = hashlib.sha256(f"{cfg.market_value_header}\0{cfg.price_header}".encode()).hexdigest()[:8]
    narrow = landed_table(spark, data_dir, "sheet_lines", f"sheet_metrics_{headers}", lambda x: A.sheet_metrics(x, cfg))
    ingested = A.ingest_valuation_archive(selected, narrow)
    return ValuationPlan(archive, sheet_lines, selected, ingested, cfg)


def valuation_plan_from(archive: DataFrame, sheet_lines: DataFrame, cfg: RiskConfig = DEFAULT) -> ValuationPlan:
    """The plan over a given listing of workbooks and their sheet rows."""
    selected = A.filter_start_date(archive, cfg)
    rows = A.ingest_valuation_archive(selected, A.sheet_metrics(sheet_lines, cfg))
    return ValuationPlan(archive, sheet_lines, selected, rows, cfg)


def discover_sheet_files(spark: SparkSession, data_dir: str,
                         sample_name: str = DEFAULT.sample_sheet_name) -> DataFrame:
    """Valuation workbooks of the archive listing, named like the sample up to its date."""
    cfg = DEFAULT.with_(sample_sheet_name=sample_name)
    return A.discover_sheet_files(read_table(spark, data_dir, "archive_files"), cfg)


def date_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date written in each archive file's name."""
    return A.date_from_filename(read_table(spark, data_dir, "archive_files"))


def date_from_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive file's date from its year, month and day folders."""
    return A.date_from_directory(read_table(spark, data_dir, "archive_files"))


def filter_start_date(spark: SparkSession, data_dir: str, start_date: date = DEFAULT.start_date) -> DataFrame:
    """Discovered workbooks dated on or after the start date."""
    return A.filter_start_date(read_table(spark, data_dir, "archive_files"), start_date=start_date)


def ingest_valuation_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every selected workbook, dated, with market value and reference price.

    They are landed as a table by date, of which a rerun writes a new version.
    Workbooks whose folders hold no valid date are listed in a quarantine table.
    """
    p = valuation_plan(spark, data_dir)
    A.quarantined_workbooks(p.selected).write.mode("overwrite").parquet(
        store_of(spark, data_dir, "undated_workbooks"))
    dates = p.selected.select(F.col("dir_date").alias("as_of")).where(F.col("as_of").isNotNull())
    return write_version(p.rows, store_of(spark, data_dir, "workbook_rows"), dates, date_folders=True)


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which metric columns the discovered workbooks offer, over which dates."""
    return A.metric_catalog(read_table(spark, data_dir, "archive_files"),
                            read_table(spark, data_dir, "sheet_lines"))


def clean_metric_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet header with its normalised form."""
    return A.clean_metric_names(read_table(spark, data_dir, "sheet_lines"))


def lookup_ticker_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value of the first row of each ticker in each workbook."""
    return valuation_plan(spark, data_dir).lookup


def distinct_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers of each workbook in first-seen order."""
    return valuation_plan(spark, data_dir).firsts


def section_between_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers of each workbook's alt section."""
    return valuation_plan(spark, data_dir).section


def classify_ticker_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five derived ticker groups of each workbook."""
    return valuation_plan(spark, data_dir).groups


def ticker_group_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value per workbook and derived ticker group."""
    return valuation_plan(spark, data_dir).group_series


def caller_group_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value per workbook for the caller-defined ticker groups."""
    p = valuation_plan(spark, data_dir)
    return V.caller_group_series(read_table(spark, data_dir, "group_members"), p.lookup, p.files, p.cfg)


def reference_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BTC reference price of each workbook."""
    return valuation_plan(spark, data_dir).price_series


def slice_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One group value per date, from the workbook with the smallest path."""
    return V.slice_series(valuation_plan(spark, data_dir).group_series)


def append_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group and price series as one long series."""
    p = valuation_plan(spark, data_dir)
    return V.append_series(p.group_series, p.price_series)


def archive_metric_series(spark: SparkSession, data_dir: str, metrics: list[str] | None = None,
                          start_date: date | None = None, sample_sheet_name: str | None = None) -> DataFrame:
    """Time series of the chosen sheet metrics (all by default) for the caller-defined ticker groups."""
    cfg = DEFAULT.with_(sample_sheet_name=sample_sheet_name or DEFAULT.sample_sheet_name)
    selected = A.filter_start_date(read_table(spark, data_dir, "archive_files"), cfg, start_date)
    return V.metric_series(selected, read_table(spark, data_dir, "sheet_lines"),
                           read_table(spark, data_dir, "group_members"), metrics)


def compat_series(p: ValuationPlan) -> DataFrame:
    return V.compat_group_series(p.section, p.lookup, p.files, p.cfg).unionByName(
        V.compat_price_series(p.ingested, p.files, p.cfg))


def ticker_group_series_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group and price series computed the way the original report did, defects included."""
    return compat_series(valuation_plan(spark, data_dir))
