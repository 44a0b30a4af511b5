"""Jobs over delivered files: risk exports, valuation workbooks and saved snapshots as they arrived."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.functions import date_from_dir_parts, ddmmyyyy_date, first_eight_digits
from podrisk.plans.firm import FirmPlan
from podrisk.plans.risk import risk_plan_from
from podrisk.plans.valuation import valuation_plan_from
from podrisk.session import read_table, write_and_read
from podrisk.sources import delivered_files
from podrisk.sources.sinks import store_of
from podrisk.sources.workbooks import decode_workbooks


def scan_risk_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of every delivered risk export, with their line numbers."""
    return delivered_files.scan_export_files(read_table(spark, data_dir, "export_files"))


def readable_sheets(spark: SparkSession, data_dir: str, files: DataFrame, unreadable_path: str | None) -> DataFrame:
    """Sheet rows of the readable workbooks; the others are listed, with the reason, in a table of their own."""
    decoded = write_and_read(decode_workbooks(files), "decoded_workbooks")
    unreadable = decoded.where(F.col("error").isNotNull()).select("file_id", "error")
    listed = unreadable.join(files.select("file_id", "path"), "file_id")
    listed.write.mode("overwrite").parquet(unreadable_path or store_of(spark, data_dir, "unreadable_workbooks"))
    return decoded.where(F.col("error").isNull()).drop("error")


def scan_valuation_sheets(spark: SparkSession, data_dir: str, unreadable_path: str | None = None) -> DataFrame:
    """Sheet rows of every readable workbook; the others are listed, with the reason, in a table of their own."""
    return readable_sheets(spark, data_dir, read_table(spark, data_dir, "workbook_files"), unreadable_path)


def load_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved daily snapshot as one long metric history."""
    return delivered_files.read_snapshot_files(read_table(spark, data_dir, "snapshot_files"))


def weekly_report_from_files(spark: SparkSession, data_dir: str, report_date: date | None = None,
                             unreadable_path: str | None = None, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The weekly report of one date, straight from the delivered exports and workbooks.

    Files are chosen by the dates in their paths before any content is read: those of the report date, by
    default the latest export's, and of the week before. Workbooks that can't be read are listed
    in a table and count as absent.
    """
    exports = read_table(spark, data_dir, "export_files").withColumn(
        "as_of", ddmmyyyy_date(first_eight_digits(F.col("export_path"))))
    report_date = report_date or exports.agg(F.max("as_of")).first()[0]
    dates = [report_date, report_date - timedelta(days=cfg.lag_days)] if report_date else []
    lines = write_and_read(delivered_files.scan_export_files(exports.where(F.col("as_of").isin(dates))), "export-lines")
    books = read_table(spark, data_dir, "workbook_files").where(date_from_dir_parts(F.col("path")).isin(dates))
    sheets = readable_sheets(spark, data_dir, books, unreadable_path or store_of(spark, data_dir, "unreadable_in_report"))
    risk = risk_plan_from(lines, read_table(spark, data_dir, "desk_pods"), cfg)
    report = FirmPlan(risk, valuation_plan_from(books.select("file_id", "path"), sheets, cfg), cfg).report
    labels = read_table(spark, data_dir, "report_cells").select("label").distinct()
    value = lambda day: F.max(F.when(F.col("as_of") == F.lit(day), F.col("value")))
    paired = report.join(labels, "label", "left_semi").groupBy("label").agg(
        value(report_date).alias("current"), value(dates[-1] if dates else None).alias("prior"))
    return paired.where("current IS NOT NULL OR prior IS NOT NULL").select(
        F.lit(report_date).cast("date").alias("as_of"), "label", "current", "prior")


def reprint_saved_reports(spark: SparkSession, data_dir: str, report_dates: list[date] | None = None) -> DataFrame:
    """The cells of weekly reports filled from saved daily snapshots, as they were published.

    For chosen dates only their snapshots and those of the week before are read.
    """
    files = delivered_files.dated_snapshot_files(read_table(spark, data_dir, "snapshot_files"))
    if report_dates is not None:
        week_before = [d - timedelta(days=DEFAULT.lag_days) for d in report_dates]
        files = files.where(F.col("as_of").isin([*report_dates, *week_before]))
    return delivered_files.saved_report_cells(
        files, read_table(spark, data_dir, "report_cells"), report_dates, DEFAULT.lag_days)
