"""Scan of delivered export CSV files: exact line numbers, per-file headers, round trip."""

from __future__ import annotations

import csv
import math
import os

from pyspark.sql import functions as F

from podrisk.sources.risk_csv import scan_risk_exports
from tests.compare import assert_same, rows_of_spark


def write_file(root, rel, rows):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        csv.writer(fh).writerows(rows)


def scanned(spark, root):
    return {(r.export_path, r.row_no): r for r in scan_risk_exports(spark, root).collect()}


def test_headers_resolved_per_file(spark, tmp_path):
    root = str(tmp_path / "exports")
    # Made-up export lines for the test.
    write_file(root, "risk/a/Risk Export 02052024.csv", [
        ["Pod(L2)", "Book(L3)", "Underlier", "Desk", "Ticker", "Delta", "$Gamma", "$Vega", "Price", "Price"],
        ["", "", "", "Strategy", "", "", "", "", "", ""],
        ["Aster", "Crypto", "BTC", "Core", "BTC", "1.5", "", "", "60000.25", "1"],
        ["Aster", "Crypto", "BTC", "Options ", "BTC-27DEC24-60000-C, weekly", "nan", "0", "2.25", "", ""],
        ["", "", "", "", "", "", "", "", "", ""],
        ["Aster", "Crypto ", "", "", "nan", "-3", "x", "", "", ""],
    ])
    write_file(root, "risk/b/Risk Export 31022024 final.csv", [
        ["Ticker", "Delta", " Pod(L2) ", "Book(L3)", "Desk", "Underlier", "Price", "Extra"],
        ["", "", "", "", "Strategy", "", "", "more"],
        ["ETH", "2", "Birch", "Crypto", "RelativeValue", "ETH", "3000", "9"],
    ])
    got = scanned(spark, root)
    a = "risk/a/Risk Export 02052024.csv"
    b = "risk/b/Risk Export 31022024 final.csv"
    assert set(got) == {(a, 3), (a, 4), (a, 5), (a, 6), (b, 3)}
    r = got[(a, 3)]
    assert (r.pod, r.book, r.underlier, r.strategy, r.ticker) == ("Aster", "Crypto", "BTC", "Core", "BTC")
    assert (r.delta, r.gamma, r.vega, r.price) == (1.5, None, None, 60000.25)
    r = got[(a, 4)]
    assert r.ticker == "BTC-27DEC24-60000-C, weekly" and r.strategy == "Options "
    assert (r.delta, r.gamma, r.vega) == (None, 0.0, 2.25)
    assert all(v is None for v in list(got[(a, 5)])[4:])
    r = got[(a, 6)]
    assert (r.book, r.ticker, r.delta, r.gamma) == ("Crypto ", "nan", -3.0, None)
    r = got[(b, 3)]
    # Gamma and Vega are absent from this file's header.
    assert (r.pod, r.strategy, r.ticker, r.delta, r.gamma, r.vega, r.price) == \
        ("Birch", "RelativeValue", "ETH", 2.0, None, None, 3000.0)
    assert got[(a, 3)].delivery_id != got[(b, 3)].delivery_id


def test_line_numbers_exact_when_a_file_is_split(spark, tmp_path):
    root = str(tmp_path / "big")
    rows = [["Pod(L2)", "Ticker", "Delta"], ["", "", ""]]
    rows += [["Aster", f"T{n}", str(n)] for n in range(3, 3003)]
    write_file(root, "risk/Risk Export 03052024.csv", rows)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        text = (spark.read.option("recursiveFileLookup", "true").text(root)
                .select("_metadata.file_block_start").distinct().count())
        got = scan_risk_exports(spark, root).select("row_no", "ticker", "delta").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert text > 1, "the file should be read in several splits"
    assert len(got) == 3000
    assert all(r.ticker == f"T{r.row_no}" and r.delta == r.row_no for r in got)


def test_round_trip_of_loaded_lines(spark, sf0001, tmp_path):
    root = str(tmp_path / "delivered")
    lines = spark.read.parquet(f"{sf0001}/risk_lines.parquet")
    latest = lines.groupBy("export_path").agg(F.max(F.struct("received_at", "delivery_id")).alias("m")).select(
        "export_path", F.col("m.delivery_id").alias("delivery_id"))
    kept = lines.join(latest, ["export_path", "delivery_id"]).dropDuplicates(["export_path", "row_no"]).toPandas()
    names = ["Pod(L2)", "Book(L3)", "Underlier", "Desk Strategy", "Ticker", "Delta", "$Gamma", "$Vega", "Price"]
    cols = ["pod", "book", "underlier", "strategy", "ticker", "delta", "gamma", "vega", "price"]

    def cell(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return ""
        return repr(float(v)) if isinstance(v, float) else str(v)

    for path, part in kept.groupby("export_path"):
        by_row = {int(r.row_no): r for r in part.itertuples()}
        out = [[n.split(" ")[0] for n in names], [" ".join(n.split(" ")[1:]) for n in names]]
        for no in range(3, max(by_row) + 1):
            r = by_row.get(no)
            out.append([cell(getattr(r, c)) for c in cols] if r is not None else [""] * len(cols))
        write_file(root, path, out)
    got = scanned(spark, root)
    blank = {None, ""}
    for r in kept.itertuples():
        s = got[(r.export_path, int(r.row_no))]
        for c in cols:
            want, have = getattr(r, c), getattr(s, c)
            if c in ("delta", "gamma", "vega", "price"):
                assert (want is None or math.isnan(want)) and have is None or want == have, (r, c)
            else:
                assert (want in blank and have in blank) or want == have, (r.export_path, r.row_no, c)


def test_wide_snapshots_unpivot_per_file_headers(spark, tmp_path):
    from podrisk.sources.saved_snapshots import read_wide_snapshots

    root = str(tmp_path / "saved")
    # Made-up saved snapshots for the test: headers differ by day, a blank index column.
    write_file(root, "daily/snapshot 02052024.csv", [
        ["", "Aster Delta", "Desk Delta", "BTC Price"],
        ["0", "1.5", "-2", "60000.25"],
    ])
    write_file(root, "daily/snapshot 09052024.csv", [
        ["", "Desk Delta", "Fund Total Delta, adjusted", "Birch Delta"],
        ["0", "3", "", "nan"],
    ])
    got = {(str(r.as_of), r.label): r.value for r in read_wide_snapshots(spark, root).collect()}
    assert got == {
        ("2024-05-02", "Aster Delta"): 1.5,
        ("2024-05-02", "Desk Delta"): -2.0,
        ("2024-05-02", "BTC Price"): 60000.25,
        ("2024-05-09", "Desk Delta"): 3.0,
        ("2024-05-09", "Fund Total Delta, adjusted"): None,
        ("2024-05-09", "Birch Delta"): None,
    }


def test_wide_snapshots_round_trip_of_the_snapshot(spark, sf0001, tmp_path):
    from podrisk.plans import risk
    from podrisk.sources.saved_snapshots import read_wide_snapshots

    root = str(tmp_path / "saved")
    snap = risk.daily_risk_snapshot(spark, sf0001).toPandas()
    for as_of, part in snap.groupby("as_of"):
        labels = list(part["label"])
        values = [repr(float(v)) for v in part["value"]]
        write_file(root, f"daily/Risk Snapshot {as_of.strftime('%d%m%Y')}.csv", [labels, values])
    back = read_wide_snapshots(spark, root)
    assert_same(rows_of_spark(back), rows_of_spark(risk.daily_risk_snapshot(spark, sf0001)))
