"""Reruns leave earlier results readable, and later runs read only what is new or asked for."""

import base64
import io
import zipfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from podrisk.plans import deliveries, firm, risk, valuation
from podrisk.sources import risk_exports as X
from podrisk.sources.landing import landed_table, lines_of_dates
from tests.compare import rows_of_spark

TABLES = ("risk_lines", "desk_pods", "archive_files", "sheet_lines", "report_cells")


def folder_with(spark, source, target, tables=TABLES):
    for name in tables:
        spark.read.parquet(f"{source}/{name}.parquet").write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return str(target)


def test_lines_of_a_date_are_dealt_to_one_task_for_the_writer(spark, sf0001):
    current, files = risk.landed_lines(spark.read.parquet(f"{sf0001}/risk_lines.parquet"))
    held = current.select("as_of", F.spark_partition_id()).distinct()
    assert held.count() == current.select("as_of").distinct().count() > 1


def scanning_side(df):
    """The part of a plan below its shuffle of lines."""
    above, below = df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(as_of", 1)
    return below


def test_hierarchy_keys_hold_no_lines_while_scanning(spark, sf0001):
    assert "HashAggregate" not in scanning_side(risk.hierarchy_key(spark, sf0001))


def test_tasks_stay_small_however_many_lines_there_are(spark, sf0001, monkeypatch):
    monkeypatch.setattr(X, "SHARE_LINES", 100)
    keys = risk.hierarchy_key(spark, sf0001)
    sizes = [r["count"] for r in keys.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == keys.count() and max(sizes) < sum(sizes) / 4


def test_only_new_files_are_read_again(spark, tmp_path):
    """Small numbered rows, made up for the test, arrive in three files."""
    def shape(df):
        return df.selectExpr("id", "id % 2 AS part")

    def ids():
        return sorted(r.id for r in landed_table(spark, str(tmp_path), "numbers", "test_numbers", shape, by="part").collect())

    path = f"{tmp_path}/numbers.parquet"
    spark.range(4).coalesce(1).write.parquet(path)
    assert ids() == [0, 1, 2, 3] == ids()
    spark.range(4, 6).coalesce(1).write.mode("append").parquet(path)
    assert ids() == [0, 1, 2, 3, 4, 5]
    # A replaced file begins the copy anew.
    spark.range(7, 9).coalesce(1).write.mode("overwrite").parquet(path)
    assert ids() == [7, 8]


def test_a_weekly_report_reads_two_dates(spark, sf0001):
    days = {r.as_of for r in risk.date_from_path_digits(spark, sf0001).collect() if r.as_of}
    day = max(d for d in days if d - timedelta(days=7) in days)
    lines = lines_of_dates(spark, sf0001, [day, day - timedelta(days=7)])
    read = {r.file_path.split("as_of=")[1][:10] for r in lines.select("_metadata.file_path").distinct().collect()}
    assert read == {str(day), str(day - timedelta(days=7))}
    scan = [x for x in lines._jdf.queryExecution().executedPlan().toString().split("\n") if "PartitionFilters" in x]
    assert scan and all("PartitionFilters: [as_of" in x for x in scan)
    report = firm.weekly_report(spark, sf0001, [day])
    everything = firm.weekly_report(spark, sf0001)
    assert rows_of_spark(report) == rows_of_spark(everything.where(everything.as_of == day)) != []


def test_old_workbooks_are_not_decoded_again(spark, sf0001, tmp_path, monkeypatch):
    folder = folder_with(spark, sf0001, tmp_path, ("archive_files", "sheet_lines"))
    first = rows_of_spark(valuation.ticker_group_series(spark, folder))
    assert first == rows_of_spark(valuation.ticker_group_series(spark, sf0001))
    plan = valuation.valuation_plan(spark, folder).rows._jdf.queryExecution().executedPlan().toString()
    assert "sheet_lines.parquet" not in plan and first == rows_of_spark(valuation.ticker_group_series(spark, folder))


def test_passive_beta_needs_no_export_lines(spark, sf0001, tmp_path):
    folder = folder_with(spark, sf0001, tmp_path, ("archive_files", "sheet_lines"))
    assert rows_of_spark(firm.passive_beta_delta(spark, folder)) == rows_of_spark(firm.passive_beta_delta(spark, sf0001))


def changed_workbook(content, change):
    """A copy of an ``.xlsx`` file whose parts went through ``change``."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(base64.b64decode(content))) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, change(name, old.read(name)))
    return out.getvalue()


def test_no_workbook_stops_the_others(spark, sf0001, tmp_path):
    """The encrypted workbook, and the one with an empty text cell, are made from delivered ones for the test."""
    files = spark.read.parquet(f"{sf0001}/workbook_files.parquet")
    good = next(r for r in files.orderBy("file_id").collect() if r.content and len(r.content) % 4 == 0)
    encrypted = bytearray(changed_workbook(good.content, lambda name, data: data))
    at = -1
    while (at := encrypted.find(b"PK\x01\x02", at + 1)) >= 0:
        encrypted[at + 8] |= 1
    empty_cell = changed_workbook(good.content, lambda name, data: data.replace(
        b"</sheetData>", b'<row r="900"><c r="A900" t="inlineStr"/></row></sheetData>'))
    rows = [(1, "a", good.content), (2, "b", base64.b64encode(bytes(encrypted)).decode()),
            (3, "c", base64.b64encode(empty_cell).decode()), (4, "d", None), (5, "e", "no base64!")]
    spark.createDataFrame(rows, "file_id long, path string, content string").write.parquet(f"{tmp_path}/workbook_files.parquet")
    out = deliveries.scan_valuation_sheets(spark, str(tmp_path), f"{tmp_path}/unreadable").groupBy("file_id").count().collect()
    counts = {r.file_id: r["count"] for r in out}
    assert set(counts) == {1, 3} and counts[1] == counts[3]
    assert {r.file_id for r in spark.read.parquet(f"{tmp_path}/unreadable").collect()} == {2, 4, 5}
