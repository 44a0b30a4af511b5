"""Writers and the stream refresh: exact round trips and reruns over small folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from podrisk.plans import firm, risk
from podrisk.streaming import refresh
from tests.compare import assert_same, rows_of_spark

OUTSIDE_DATE = dt.date(2031, 1, 2)


def copy_tables(spark, src, dst, names, transform=None):
    """Write the named tables of ``src`` into a new folder ``dst``, optionally changed."""
    for name in names:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if transform and name in transform:
            df = transform[name](df)
        df.write.parquet(f"{dst}/{name}.parquet")


def _split_by_arrival(spark, src, dst, parts):
    """Write the loaded lines as several files, in order of arrival (received_at)."""
    lines = spark.read.parquet(f"{src}/risk_lines.parquet")
    stamps = sorted(r.received_at for r in lines.select("received_at").distinct().collect())
    cuts = [stamps[len(stamps) * i // parts] for i in range(1, parts)] + [None]
    low = None
    for high in cuts:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("received_at") >= low)
        if high is not None:
            cond = cond & (F.col("received_at") < high)
        lines.where(cond).coalesce(1).write.mode("append").parquet(f"{dst}/risk_lines.parquet")
        low = high
    spark.read.parquet(f"{src}/desk_pods.parquet").write.parquet(f"{dst}/desk_pods.parquet")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_refresh_equals_batch_snapshot(spark, sf0001, odd_dir, tmp_path, which):
    src = sf0001 if which == "small" else odd_dir
    folder = str(tmp_path / "arrivals")
    _split_by_arrival(spark, src, folder, 4)
    root = str(tmp_path / "state")
    got = refresh.snapshot_stream_refresh(spark, folder, root=root, files_per_trigger=1)
    want = risk.daily_risk_snapshot(spark, src)
    assert_same(rows_of_spark(got), rows_of_spark(want))
    # Lines of files without a valid date are kept aside, not lost.
    lines = spark.read.parquet(f"{src}/risk_lines.parquet")
    undated = risk.date_from_path_digits(spark, src).where(~F.col("valid")).select("export_path")
    bad = lines.join(undated, "export_path", "left_semi").count()
    quarantine = f"{root}/0/quarantine"
    quarantined = spark.read.parquet(quarantine).count() if os.path.exists(quarantine) else 0
    assert quarantined == bad

    # A restart over the same state finds nothing new and keeps the same result.
    again = refresh.snapshot_stream_refresh(spark, folder, root=root, files_per_trigger=1)
    assert_same(rows_of_spark(again), rows_of_spark(want))


def test_stream_refresh_reads_a_replaced_file_and_changed_pods(spark, sf0001, tmp_path):
    folder, root = str(tmp_path / "source"), str(tmp_path / "state")
    lines = spark.read.parquet(f"{sf0001}/risk_lines.parquet")
    pods = spark.read.parquet(f"{sf0001}/desk_pods.parquet")
    some = [r.export_path for r in lines.select("export_path").distinct().orderBy("export_path").limit(6).collect()]
    for kept_lines, kept_pods in [
        (lines.where(F.col("export_path").isin(some[:3])), pods),
        (lines.where(F.col("export_path").isin(some[2:])), pods),
        (lines.where(F.col("export_path").isin(some[2:])), pods.where(F.col("pod") != pods.first().pod)),
    ]:
        os.makedirs(folder, exist_ok=True)
        kept_lines.toPandas().to_parquet(f"{folder}/risk_lines.parquet", coerce_timestamps="us")
        kept_pods.toPandas().to_parquet(f"{folder}/desk_pods.parquet")
        spark.catalog.clearCache()
        got = refresh.snapshot_stream_refresh(spark, folder, root=root)
        assert_same(rows_of_spark(got), rows_of_spark(risk.daily_risk_snapshot(spark, folder)))


def test_refresh_reads_the_lines_of_a_batch_three_times(spark, sf0001, tmp_path):
    """Once for their paths and once for each of the two tables that they go to."""
    lines = spark.read.parquet(f"{sf0001}/risk_lines.parquet")
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    pods = spark.read.parquet(f"{sf0001}/desk_pods.parquet")
    refresh.refresh_batch(spark, lines.mapInArrow(counted, lines.schema), 0, str(tmp_path / "state"), pods)
    assert read.value <= 3 * lines.count()
