"""Jobs without a reference statement, checked against brute-force versions in pandas.

Each test recomputes a job's result from the rows of the jobs it is defined on
(already checked against SQL elsewhere) with plain pandas, and compares.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from podrisk.session import read_table
from podrisk.plans import firm, outline, risk, valuation

MAJORS = ("BTC", "ETH", "SOL")
ASSETS = MAJORS + ("Alts",)


@pytest.fixture(scope="module")
def frames(spark, sf0001, odd_dir):
    """Collected job results, computed once per (job, folder)."""
    cache = {}
    dirs = {"small": sf0001, "odd": odd_dir}

    def get(job, which="small"):
        key = (job.__module__, job.__name__, which)
        if key not in cache:
            cache[key] = job(spark, dirs[which]).toPandas()
        return cache[key]

    return get


def desk_pods(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/desk_pods.parquet").collect()
    return sorted(r.pod for r in rows if r.kind == "desk"), sorted(r.pod for r in rows if r.kind == "principal")


def as_dict(df: pd.DataFrame, keys, value):
    return {tuple(r[k] for k in keys): r[value] for _, r in df.iterrows()}


def close(a, b):
    if a is None or b is None or (isinstance(a, float) and pd.isna(a)) or (isinstance(b, float) and pd.isna(b)):
        return (a is None or pd.isna(a)) and (b is None or pd.isna(b))
    return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


def assert_same_map(got: dict, want: dict):
    assert set(got) == set(want), (sorted(set(got) - set(want))[:5], sorted(set(want) - set(got))[:5])
    bad = [(k, got[k], want[k]) for k in want if not close(got[k], want[k])]
    assert not bad, bad[:5]


# ---- labels and snapshot ------------------------------------------------------

def expected_labels(desk, principal):
    labels = {}
    for p in desk:
        for a in ASSETS:
            for b in ("Core", "Options", "RelativeValue"):
                labels[f"{p} {a} {b} Delta"] = False
            labels[f"{p} {a} Delta"] = False
        labels[f"{p} Delta"] = False
    for p in desk + principal:
        for x in MAJORS:
            labels[f"{p} {x} Options Gamma"] = False
            labels[f"{p} {x} Options Vega"] = False
    for k in principal:
        for x in MAJORS:
            for b in ("Core", "ETF", "Options"):
                labels[f"{k} {x} {b} Delta"] = True
        labels[f"{k} SOL Locked SOL Delta"] = True
        labels[f"{k} SOL Locked FTX_SOL Delta"] = True
        for b in ("Core", "Options", "RelativeValue"):
            labels[f"{k} Alts {b} Delta"] = True
        for a in ASSETS:
            labels[f"{k} {a} Delta"] = True
            labels[f"{k} {a} Spot Delta"] = True
        labels[f"{k} Delta"] = True
    for x in MAJORS:
        labels[f"{x} Price"] = True
    for a in ASSETS:
        labels[f"Desk {a} Spot Delta"] = True
        labels[f"Desk {a} Options Delta"] = True
        for m in ("Delta", "Gamma", "Vega"):
            labels[f"Desk {a} {m}"] = True
            labels[f"Fund {a} Total {m}"] = True
    for m in ("Delta", "Gamma", "Vega"):
        labels[f"Desk {m}"] = True
        labels[f"Fund Total {m}"] = True
    labels["Desk ex-Alts Delta"] = True
    return labels


def test_metric_label_enumerates_every_label(spark, sf0001, frames):
    desk, principal = desk_pods(spark, sf0001)
    got = frames(risk.metric_label)
    assert got["label"].is_unique
    assert dict(zip(got["label"], got["always"])) == expected_labels(desk, principal)
    assert int(got["always"].sum()) == 65


@pytest.mark.parametrize("which", ["small", "odd"])
def test_snapshot_labels_and_dense_part(spark, sf0001, odd_dir, frames, which):
    data_dir = sf0001 if which == "small" else odd_dir
    desk, principal = desk_pods(spark, data_dir)
    labels = expected_labels(desk, principal)
    snap = frames(risk.daily_risk_snapshot, which)
    assert not snap.duplicated(["as_of", "label"]).any()
    assert set(snap["label"]) <= set(labels)
    dates = set(frames(risk.ingest_risk_exports, which)["as_of"])
    assert set(snap["as_of"]) == dates
    always = {lbl for lbl, a in labels.items() if a}
    per_date = snap[snap["label"].isin(always)].groupby("as_of")["label"].nunique()
    assert (per_date == len(always)).all() and len(per_date) == len(dates)

    dense = frames(risk.densify_metrics, which)
    assert len(dense) == len(always) * len(dates)
    assert dense["value"].notna().all()
    want = as_dict(snap[snap["label"].isin(always)], ["as_of", "label"], "value")
    assert_same_map(as_dict(dense, ["as_of", "label"], "value"), want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_snapshot_values_come_from_the_rollups(spark, sf0001, odd_dir, frames, which):
    data_dir = sf0001 if which == "small" else odd_dir
    desk, principal = desk_pods(spark, data_dir)
    k = principal[0]
    snap = as_dict(frames(risk.daily_risk_snapshot, which), ["as_of", "label"], "value")
    want = {}
    for _, r in frames(risk.pod_delta_rollup, which).iterrows():
        parts = [r.pod] + [x for x in (r.asset, r.bucket) if x != "ALL"] + ["Delta"]
        want[(r.as_of, " ".join(parts))] = r.delta
    for _, r in frames(risk.principal_delta_rollup, which).iterrows():
        parts = [k] + [x for x in (r.asset, r.bucket) if x != "ALL"] + ["Delta"]
        want[(r.as_of, " ".join(parts))] = r.delta
    for _, r in frames(risk.pod_option_greeks, which).iterrows():
        want[(r.as_of, f"{r.pod} {r.asset} Options {r.measure}")] = r.value
    for _, r in frames(risk.principal_option_greeks, which).iterrows():
        want[(r.as_of, f"{k} {r.asset} Options {r.measure}")] = r.value
    for _, r in frames(risk.reference_prices, which).iterrows():
        want[(r.as_of, f"{r.asset} Price")] = r.price
    for _, r in frames(risk.fund_totals, which).iterrows():
        label = f"Fund {r.asset} Total {r.measure}" if r.asset != "ALL" else f"Fund Total {r.measure}"
        want[(r.as_of, label)] = r.value
    for key, value in want.items():
        assert key in snap, key
        assert close(snap[key], value), (key, snap[key], value)
    # Sparse labels appear exactly when their roll-up row does.
    sparse = {key for key in snap if key[1].split(" ")[0] in desk
              or key[1].endswith(("Options Gamma", "Options Vega"))}
    assert sparse <= set(want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stack_detail_and_summary_parts(spark, sf0001, odd_dir, frames, which):
    data_dir = sf0001 if which == "small" else odd_dir
    desk, principal = desk_pods(spark, data_dir)
    snap = frames(risk.daily_risk_snapshot, which)
    stacked = frames(risk.stack_detail_and_summary, which)
    assert len(stacked) == len(snap)
    names = tuple(f"{p} " for p in desk + principal)
    for _, r in stacked.iterrows():
        assert r.part == ("Deltas" if r.label.startswith(names) else "Summary"), r.label
    assert_same_map(as_dict(stacked, ["as_of", "label"], "value"), as_dict(snap, ["as_of", "label"], "value"))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_delta_only_snapshot_is_the_delta_part(frames, which):
    snap = frames(risk.daily_risk_snapshot, which)
    want = as_dict(snap[snap["label"].str.endswith("Delta")], ["as_of", "label"], "value")
    assert_same_map(as_dict(frames(risk.delta_only_snapshot, which), ["as_of", "label"], "value"), want)


def test_delta_only_snapshot_ignores_other_measures(spark, sf0001, tmp_path, frames):
    """Nulling Gamma, Vega and Price in the input leaves the Delta-only snapshot unchanged."""
    folder = str(tmp_path / "nulled")
    lines = spark.read.parquet(f"{sf0001}/risk_lines.parquet")
    from pyspark.sql import functions as F

    nulled = lines.select(*[F.lit(None).cast("double").alias(c) if c in ("gamma", "vega", "price") else c
                            for c in lines.columns])
    nulled.write.parquet(f"{folder}/risk_lines.parquet")
    spark.read.parquet(f"{sf0001}/desk_pods.parquet").write.parquet(f"{folder}/desk_pods.parquet")
    got = risk.delta_only_snapshot(spark, folder).toPandas()
    assert_same_map(as_dict(got, ["as_of", "label"], "value"),
                    as_dict(frames(risk.delta_only_snapshot), ["as_of", "label"], "value"))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_drop_zero_metrics_brute_force(spark, sf0001, odd_dir, frames, which):
    data_dir = sf0001 if which == "small" else odd_dir
    desk, principal = desk_pods(spark, data_dir)
    contrib = frames(risk.risk_contributions, which)

    def dec(v):
        return Decimal(0) if v is None or pd.isna(v) else Decimal(repr(float(v))).quantize(Decimal("0.01"))

    groups = {}
    for _, r in contrib.iterrows():
        keys = []
        if r.pod in desk:
            keys += [(f"{r.pod} {r.asset} {r.bucket} Delta", "delta"), (f"{r.pod} {r.asset} Delta", "delta"),
                     (f"{r.pod} Delta", "delta")]
        if r.bucket == "Options" and r.asset in MAJORS:
            keys += [(f"{r.pod} {r.asset} Options Gamma", "gamma"), (f"{r.pod} {r.asset} Options Vega", "vega")]
        for label, measure in keys:
            n, s = groups.get((r.as_of, label), (0, Decimal(0)))
            groups[(r.as_of, label)] = (n + 1, s + dec(r[measure]))
    want = {key: n for key, (n, s) in groups.items() if n > 0 and s == 0}
    got = frames(risk.drop_zero_metrics, which)
    assert dict(zip(zip(got["as_of"], got["label"]), got["contributions"])) == want
    snap = set(zip(*[frames(risk.daily_risk_snapshot, which)[c] for c in ("as_of", "label")]))
    assert not (set(want) & snap)


# ---- firm report ------------------------------------------------------------

@pytest.mark.parametrize("which", ["small", "odd"])
def test_firm_metrics_and_report(frames, which):
    snap = frames(risk.daily_risk_snapshot, which)
    passive = frames(firm.passive_beta_delta, which)
    liquid = frames(firm.liquid_ventures_delta, which)
    fund = as_dict(snap[snap["label"] == "Fund Total Delta"], ["as_of"], "value")
    want = {}
    for _, r in passive.iterrows():
        want[(r.as_of, "Passive Beta Delta")] = r.value
        want[(r.as_of, "Fund Total Delta")] = fund.get((r.as_of,), 0.0) + r.value
    for _, r in liquid.iterrows():
        want[(r.as_of, "Liquid Ventures Delta")] = r.value
    firm_rows = frames(firm.integrate_firm_metrics, which)
    assert_same_map(as_dict(firm_rows, ["as_of", "label"], "value"), want)

    report = dict(as_dict(snap, ["as_of", "label"], "value"))
    report.update(want)
    got = frames(firm.daily_firm_report, which)
    assert not got.duplicated(["as_of", "label"]).any()
    assert_same_map(as_dict(got, ["as_of", "label"], "value"), report)

    merged = frames(firm.merge_metrics_last_wins, which)
    assert_same_map(as_dict(merged, ["as_of", "label"], "value"), report)
    sources = as_dict(merged, ["as_of", "label"], "source")
    assert all(sources[k] == ("firm" if k in want else "snapshot") for k in sources)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_liquid_ventures_from_slices(frames, which):
    sliced = frames(valuation.slice_series, which)
    alts = as_dict(sliced[sliced["group_name"] == "Alts"], ["as_of"], "value")
    rollup = frames(risk.principal_delta_rollup, which)
    k_alts = as_dict(rollup[(rollup["asset"] == "Alts") & (rollup["bucket"] == "ALL")], ["as_of"], "delta")
    want = {d: alts[d] - k_alts[d] for d in set(alts) & set(k_alts)}
    got = frames(firm.liquid_ventures_delta, which)
    assert_same_map(as_dict(got, ["as_of"], "value"), want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_week_over_week_and_report(spark, sf0001, odd_dir, frames, which):
    data_dir = sf0001 if which == "small" else odd_dir
    report = as_dict(frames(firm.daily_firm_report, which), ["as_of", "label"], "value")
    dates = {d for d, _ in report}
    want = {}
    for d in dates:
        prior = d - dt.timedelta(days=7)
        labels = {lbl for (x, lbl) in report if x in (d, prior)}
        for lbl in labels:
            want[(d, lbl)] = (report.get((d, lbl)), report.get((prior, lbl)))
    wow = frames(firm.week_over_week, which)
    got = {(r.as_of, r.label): (r.current, r.prior) for r in wow.itertuples()}
    assert set(got) == set(want)
    assert all(close(got[k][0], want[k][0]) and close(got[k][1], want[k][1]) for k in want)

    cells = spark.read.parquet(f"{data_dir}/report_cells.parquet").toPandas()
    feed = {}
    for (d, lbl), (cur, pri) in want.items():
        for c in cells[cells["label"] == lbl].itertuples():
            v = cur if c.period == "current" else pri
            if v is not None and not pd.isna(v):
                feed[(d, c.cell)] = v
    got_feed = frames(firm.report_cell_feed, which)
    assert_same_map(as_dict(got_feed, ["as_of", "cell"], "value"), feed)

    layout = set(cells["label"])
    weekly = {k: v for k, v in want.items() if k[1] in layout
              and not all(x is None or pd.isna(x) for x in v)}
    got_weekly = frames(firm.weekly_report, which)
    pairs = {(r.as_of, r.label): (r.current, r.prior) for r in got_weekly.itertuples()}
    assert set(pairs) == set(weekly)
    assert all(close(pairs[k][0], weekly[k][0]) and close(pairs[k][1], weekly[k][1]) for k in weekly)


def test_weekly_report_for_chosen_dates_and_strict_mode(spark, sf0001, frames):
    full = frames(firm.weekly_report)
    dates = sorted(set(full["as_of"]))
    chosen = dates[-2:]
    got = firm.weekly_report(spark, sf0001, report_dates=chosen).toPandas()
    assert set(got["as_of"]) <= set(chosen)
    assert len(got) == int(full["as_of"].isin(chosen).sum())
    # The earliest date has no data a week before it.
    with pytest.raises(ValueError):
        firm.weekly_report(spark, sf0001, report_dates=[dates[0]], strict=True).collect()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_validate_inputs_no_sheet_and_price_leaf(frames, which):
    got = frames(firm.validate_inputs, which)
    dates = set(frames(risk.ingest_risk_exports, which)["as_of"])
    sheet_dates = set(frames(valuation.ingest_valuation_archive, which)["as_of"])
    no_sheet = set(got.loc[got["check"] == "no_sheet", "as_of"])
    assert no_sheet == dates - sheet_dates
    prices = frames(risk.reference_prices, which)
    want = {(r.as_of, r.asset) for r in prices.itertuples() if not r.found}
    assert set(zip(*[got.loc[got["check"] == "no_price_leaf", c] for c in ("as_of", "detail")])) == want
    assert set(got["as_of"]) <= dates


def test_validate_inputs_strict_mode_fails(spark, odd_dir, frames):
    if frames(firm.validate_inputs, "odd").empty:
        pytest.skip("no violations in this copy")
    with pytest.raises(Exception):
        firm.validate_inputs(spark, odd_dir, strict=True).collect()


# ---- outline order --------------------------------------------------------------

@pytest.mark.parametrize("which", ["small", "odd"])
def test_order_report_metrics_places_totals(frames, which):
    got = frames(outline.order_report_metrics, which)
    totals = frames(outline.outline_bucket_totals, which)
    n_totals = totals.groupby(["export_path", "pod"]).size()
    for (path, pod), part in got.groupby(["export_path", "pod"]):
        part = part.sort_values("ordinal")
        assert list(part["ordinal"]) == list(range(1, len(part) + 1))
        names = {f"{pod} Total {b} Delta" for b in ("BTC", "ETH", "SOL", "ALTS")} | {f"{pod} Total Delta"}
        labels = part["label"].tolist()
        is_total = [lbl in names for lbl in labels]
        n = sum(is_total)
        assert n == n_totals.get((path, pod), 0) == 5
        first = is_total.index(True)
        # The five totals form one run, right after the Crypto Core entry or at the end.
        assert all(is_total[first:first + n])
        anchor = f"{pod} Crypto Core Delta"
        if anchor in labels:
            assert labels[first - 1] == anchor
        else:
            assert first + n == len(labels)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_wide_snapshot_pivots_the_report(spark, sf0001, odd_dir, frames, which):
    data_dir = sf0001 if which == "small" else odd_dir
    desk, principal = desk_pods(spark, data_dir)
    report = as_dict(frames(firm.daily_firm_report, which), ["as_of", "label"], "value")
    wide = frames(firm.wide_snapshot, which)
    labels = list(expected_labels(desk, principal)) + ["Passive Beta Delta", "Liquid Ventures Delta"]
    assert wide.columns[0] == "as_of" and sorted(wide.columns[1:]) == sorted(labels)
    labels = list(wide.columns[1:])
    assert wide["as_of"].is_unique and set(wide["as_of"]) == {d for d, _ in report}
    for row in wide.itertuples(index=False):
        for lbl, v in zip(labels, row[1:]):
            assert close(v, report.get((row[0], lbl))), (row[0], lbl, v)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_compat_snapshot_reproduces_the_original_summary(spark, sf0001, odd_dir, frames, which):
    data_dir = sf0001 if which == "small" else odd_dir
    desk, principal = desk_pods(spark, data_dir)
    labels = expected_labels(desk, principal)
    compat = frames(risk.daily_risk_snapshot_compat, which)
    assert not compat.duplicated(["as_of", "label"]).any()
    assert set(compat["label"]) <= set(labels)
    values = as_dict(compat, ["as_of", "label"], "value")
    dates = set(frames(risk.ingest_risk_exports, which)["as_of"])
    always = [lbl for lbl, a in labels.items() if a]
    for d in dates:
        assert all((d, lbl) in values for lbl in always), d
        # The original summary never fills the overall Greeks.
        for lbl in ("Desk Gamma", "Desk Vega", "Fund Total Gamma", "Fund Total Vega"):
            assert values[(d, lbl)] == 0.0
        bucket_labels = {(x, lbl): v for (x, lbl), v in values.items() if x == d and lbl.endswith(" Delta")
                         and lbl.split(" ")[0] in desk and len(lbl.split(" ")) == 4}
        buckets = list(bucket_labels.values())
        ex_alts = [v for (_, lbl), v in bucket_labels.items() if lbl.split(" ")[1] != "Alts"]
        pod_totals = [values.get((d, f"{p} Delta")) for p in desk if (d, f"{p} Delta") in values]
        parts = buckets + pod_totals
        if any(v is None or pd.isna(v) for v in parts + ex_alts):
            continue
        # The desk total counts every bucket and every pod total: twice the sum.
        assert close(values[(d, "Desk Delta")], sum(parts))
        assert close(values[(d, "Desk ex-Alts Delta")], sum(ex_alts) + sum(pod_totals))
        k_total = values[(d, f"{principal[0]} Delta")]
        if k_total is not None and not pd.isna(k_total):
            assert close(values[(d, "Fund Total Delta")], sum(parts) + k_total)


def test_strict_ingest_fails_on_undated_files(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/risk_lines.parquet")
    undated = [r.valid for r in risk.date_from_path_digits(spark, sf0001).collect()].count(False)
    if undated == 0:
        pytest.skip("every file of this folder is dated")
    with pytest.raises(ValueError):
        risk.ingest_risk_exports(spark, sf0001, strict=True)
    assert risk.ingest_risk_exports(spark, sf0001).count() < lines.count()


def test_line_scan_never_parses_dates(spark, sf0001):
    """The export date is read per file; no date parse may reach the scan of the lines."""
    # What the ingest lands, as its result is a scan of the landed table.
    landed = lambda spark, folder: risk.landed_lines(read_table(spark, folder, "risk_lines"))[0]
    for job in (landed, risk.first_measures_by_key, risk.risk_contributions):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.split("\n") if "risk_lines.parquet" in line]
        assert scans, job.__name__
        assert not any("regexp_extract" in line or "gettimestamp" in line for line in scans), scans
