"""Exposure by coin, stress results, expiries, coverage and reprinted reports against plain Python versions."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from podrisk.plans import deliveries, firm, risk


def test_coins_add_up_to_the_fund_total(spark, sf0001):
    coins = firm.firm_exposure_by_coin(spark, sf0001).toPandas()
    report = firm.daily_firm_report(spark, sf0001).where("label = 'Fund Total Delta'").toPandas()
    totals = coins.groupby("as_of").total.sum()
    for day, value in zip(report.as_of, report.value):
        assert totals.get(day, 0) == pytest.approx(value, abs=1e-3)
    assert not coins.duplicated(["as_of", "coin"]).any() and "FTX_SOL" not in set(coins.coin)
    by_size = coins.total.abs().groupby(coins.as_of).rank(method="min", ascending=False)
    assert (by_size == coins.exposure_rank).all()


def test_stress_results_match_every_position(spark, sf0001):
    rows = risk.risk_contributions(spark, sf0001).toPandas().fillna({"delta": 0, "gamma": 0, "vega": 0})
    expected = defaultdict(float)
    for r in rows.itertuples():
        for scope in {r.pod, "Fund", *(["Desk"] if r.kind == "desk" else [])}:
            for p in (-10, 5):
                expected[r.as_of, scope, p, 3] += r.delta * p / 100 + r.gamma * p * p / 200 + r.vega * 3
    out = risk.stress_test(spark, sf0001, price_moves=(-10, 5, 5.0), vol_moves=(3,)).collect()
    got = {(r.as_of, r.scope, r.price_move, r.vol_move): r.result for r in out}
    assert len(got) == len(out) and got == pytest.approx(dict(expected), abs=1e-3)


def test_coverage_names_missing_days(spark, tmp_path):
    """Deliveries made up for the test: one folder misses Tuesday, 6 August 2024."""
    def line(folder, day, delivery, row_no):
        return (f"{folder}/Risk Export {day:02d}082024.csv", delivery, datetime(2024, 8, day, 20 + delivery % 2), row_no)

    rows = [line("a", 5, 1, n) for n in (3, 4, 5)] + [line("a", 7, 2, 3), line("b", 6, 4, 3), line("b", 6, 5, 3), line("b", 6, 5, 4)]
    schema = "export_path string, delivery_id long, received_at timestamp, row_no long"
    blank = {c: F.lit("x") for c in ("pod", "book", "underlier", "strategy", "ticker")}
    numbers = {c: F.lit(1.0) for c in ("delta", "gamma", "vega", "price")}
    spark.createDataFrame(rows, schema).withColumns(blank | numbers).write.parquet(f"{tmp_path}/risk_lines.parquet")
    out = {(r.folder, r.as_of.day): tuple(r)[2:6] for r in risk.export_coverage(spark, str(tmp_path)).collect()}
    assert out == {("a", 5): (True, 3, None, 1), ("a", 6): (False, 0, 3.0, 0), ("a", 7): (True, 1, 3.0, 1),
                   ("b", 6): (True, 2, None, 2), ("b", 7): (False, 0, 2.0, 0)}


def test_coverage_compares_lines_once(spark, sf0001):
    plan = risk.export_coverage(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "export_path" in plan and "row_no" not in plan


def test_reprinted_cells_are_the_saved_values(spark, sf0001):
    cells = spark.read.parquet(f"{sf0001}/report_cells.parquet").collect()
    newest, saved = {}, {}
    for r in spark.read.parquet(f"{sf0001}/snapshot_files.parquet").orderBy("file_id").collect():
        newest[r.path] = r.file_id
    for r in deliveries.load_snapshot_history(spark, sf0001).collect():
        saved[r.path.rpartition("/")[0], r.as_of, r.label] = r.value
    days = {(run, day) for run, day, _ in saved}
    expected = {}
    for run, day in days:
        for c in cells:
            value = saved.get((run, day - timedelta(days=7 if c.period == "prior" else 0), c.label))
            if value is not None:
                expected[run, day, c.cell] = value
    out = deliveries.reprint_saved_reports(spark, sf0001).collect()
    assert {(r.run, r.as_of, r.cell): r.value for r in out} == expected and len(out) == len(expected)
    day = max(d for _, d in days)
    one = deliveries.reprint_saved_reports(spark, sf0001, [day]).collect()
    assert {(r.run, r.as_of, r.cell): r.value for r in one} == {k: v for k, v in expected.items() if k[1] == day}


def test_report_from_files_ignores_other_dates(spark, sf0001, tmp_path):
    whole = deliveries.weekly_report_from_files(spark, sf0001, unreadable_path=f"{tmp_path}/u1")
    day = whole.first().as_of
    wanted = [d.strftime("%d%m%Y") for d in (day, day - timedelta(days=7))]
    for name, path in (("export_files", "export_path"), ("workbook_files", "path")):
        files = spark.read.parquet(f"{sf0001}/{name}.parquet")
        kept = F.col(path).rlike("|".join(map(re.escape, wanted)))
        # The content of all other dates is damaged for the test.
        files.withColumn("content", F.when(kept, F.col("content")).otherwise("damaged")).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("desk_pods", "report_cells"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    again = deliveries.weekly_report_from_files(spark, str(tmp_path), unreadable_path=f"{tmp_path}/u2")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, whole.collect())) != []
