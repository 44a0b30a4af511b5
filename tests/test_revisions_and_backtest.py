"""The audit of revised figures against snapshots of earlier states, and the backtest against plain Python."""

from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from podrisk.operators.revisions import held_values
from podrisk.operators.snapshot import figure_revisions
from podrisk.plans import risk
from podrisk.sources.risk_exports import known_states


def test_revisions_replay_every_earlier_snapshot(spark, sf0001):
    rows = risk.report_revisions(spark, sf0001).collect()
    assert {r.revision for r in rows} > {1}
    history = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.as_of, r.label, r.known_at)):
        seen = history[r.as_of, r.label]
        assert r.revision == len(seen) + 1 and r.previous == (seen[-1][1] if seen else None) and r.previous != r.value
        seen.append((r.known_at, r.value))

    lines = spark.read.parquet(f"{sf0001}/risk_lines.parquet")
    pods = spark.read.parquet(f"{sf0001}/desk_pods.parquet")
    arrivals = lines.groupBy("export_path", "delivery_id").agg(F.max("received_at").alias("arrived")).toPandas()
    corrected = arrivals[arrivals.duplicated("export_path", keep=False)].arrived.sort_values()
    for time in (corrected.iloc[0], corrected.iloc[len(corrected) // 2], arrivals.arrived.max()):
        ids = arrivals[arrivals.arrived <= time].delivery_id.tolist()
        then = risk.snapshot_of(risk.risk_plan_from(lines.where(F.col("delivery_id").isin(ids)), pods)).collect()
        known = {key: [v for at, v in seen if at <= time][-1:] for key, seen in history.items()}
        known = {key: v[0] for key, v in known.items() if v and v[0] is not None}
        assert known == pytest.approx({(r.as_of, r.label): r.value for r in then}, abs=1e-4)


def test_figures_that_vanish_and_return(spark):
    """Five states of one date, made up for the test."""
    state = "struct<as_of: date, state: int, known_at: timestamp, next: timestamp>"
    at = [f"2024-08-05 2{i}:00:00" if i < 4 else f"2024-08-06 0{i}:00:00" for i in range(5)]
    values = {"a": [1.0, 1.00001, None, 1.0, 2.0], "b": [None, 5.0, 5.0, 5.0, None], "c": [0.0, 0.0, 0.0, 0.0, 0.0]}
    rows = [("2024-08-05", i, at[i], at[i + 1] if i < 4 else None, label, v)
            for label, vs in values.items() for i, v in enumerate(vs) if v is not None]
    told = spark.createDataFrame(rows, "d string, i int, k string, n string, label string, value double").select(
        F.struct(F.to_date("d"), "i", F.to_timestamp("k"), F.to_timestamp("n")).cast(state).alias("as_of"), "label", "value")
    out = figure_revisions(told).select("label", F.col("known_at").cast("string"), "revision", "previous", "value").collect()
    assert sorted(map(tuple, out), key=lambda r: (r[0], r[2])) == [
        ("a", at[0], 1, None, 1.0), ("a", at[2], 2, 1.0, None), ("a", at[3], 3, None, 1.0), ("a", at[4], 4, 1.0, 2.0),
        ("b", at[1], 1, None, 5.0), ("b", at[4], 2, 5.0, None), ("c", at[0], 1, None, 0.0)]


def test_backtest_values_positions_at_the_next_prices(spark, sf0001):
    p = risk.risk_plan(spark, sf0001)
    quotes = defaultdict(list)
    for r in p.nodes.where("ticker = underlier AND price > 0").collect():
        quotes[r.as_of, r.underlier].append(r.price)
    price = {key: median(found) for key, found in quotes.items()}
    days = sorted(r.as_of for r in p.dates.collect())
    following = dict(zip(days, days[1:]))
    gained = defaultdict(float)
    for r in p.contributions.where("delta IS NOT NULL").collect():
        coin = "SOL" if r.underlier == "FTX_SOL" else r.underlier
        was, now = price.get((r.as_of, coin)), price.get((following.get(r.as_of), coin))
        for scope in {r.pod, "Fund", *(["Desk"] if r.kind == "desk" else [])}:
            gained[r.as_of, scope] += r.delta * (now / was - 1) if was and now else 0
    var = {(r.as_of, r.scope): r.var_95 for r in risk.value_at_risk(spark, sf0001).collect() if r.as_of in following}

    out = sorted(risk.var_backtest(spark, sf0001).collect(), key=lambda r: r.as_of)
    assert {(r.as_of, r.scope): r.var_95 for r in out} == pytest.approx(var) and len(out) == len(var) > 0
    seen, breaches = defaultdict(int), defaultdict(int)
    for r in out:
        assert r.next_date == following[r.as_of]
        assert r.result == pytest.approx(gained[r.as_of, r.scope], rel=1e-9, abs=1e-6)
        assert r.breach == (r.result + r.var_95 < -1e-4)
        seen[r.scope] += 1
        breaches[r.scope] += r.breach
        assert (r.observations, r.breaches) == (seen[r.scope], breaches[r.scope])
    assert sum(breaches.values()) > 0


def test_a_node_takes_each_value_for_the_states_that_no_earlier_file_covers(spark):
    """Files and the states of their deliveries, made up for the test."""
    found = [(2, 1, 9, 20.0), (1, 3, 5, 10.0), (1, 7, 8, 11.0), (3, 1, 9, 30.0), (4, 1, 12, 40.0)]
    rows = spark.createDataFrame([(found,)], "found array<struct<file_rank: bigint, since: int, until: int, value: double>>")
    held = rows.select(F.inline(held_values(F.col("found")))).collect()
    assert sorted(map(tuple, held)) == [
        (1, 3, 20.0), (3, 5, 10.0), (5, 7, 20.0), (7, 8, 11.0), (8, 9, 20.0), (9, 12, 40.0)]


def test_lines_do_not_multiply_with_the_states_of_their_date(spark):
    """Twelve files of one date arriving one after another, made up for the test."""
    lines = spark.range(12 * 50).select(
        F.concat(F.lit("risk/"), F.col("id") % 12, F.lit("/Risk Export 05082024.csv")).alias("export_path"),
        (F.col("id") % 12).alias("delivery_id"), F.timestamp_seconds(1722900000 + F.col("id") % 12).alias("received_at"),
        F.col("id").alias("row_no"))
    states, deliveries = known_states(lines)
    assert states.count() == 12
    assert lines.join(deliveries, ["export_path", "delivery_id"]).count() == lines.count()
