"""Metric labels of the daily snapshot.

A label is the dimensions of a figure joined by single spaces, e.g.
``"Aster BTC Core Delta"`` or ``"Fund Alts Total Gamma"``. A pod's labels are its
name followed by the figures of its kind; the desk, the fund and the prices have
labels of their own. The snapshot emits some labels on every date (dense) and
others only when they are non-zero (sparse).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.operators.pods import DESK, PRINCIPAL
from podrisk.operators.rollup import fixed_grid, pod_grid

MEASURE_NAMES = ("Delta", "Gamma", "Vega")
BUCKETS = ("Core", "Options", "RelativeValue")


def join_label(*parts: Column | str) -> Column:
    """Parts joined by one space; null parts are skipped."""
    return F.concat_ws(" ", *[F.lit(p) if isinstance(p, str) else p for p in parts])


def pod_figures(cfg: RiskConfig = DEFAULT) -> list[tuple[str, str, bool]]:
    """(kind of pod, figure, always) for every figure that a pod can have."""
    greeks = [f"{x} Options {m}" for x in cfg.majors for m in ("Gamma", "Vega")]
    desk = [f"{a} {b} Delta" for a in cfg.assets for b in BUCKETS]
    desk += [f"{a} Delta" for a in cfg.assets] + ["Delta"]
    principal = [f"{x} {b} Delta" for x in cfg.majors for b in ("Core", "ETF", "Options")]
    principal += [f"{asset} {bucket} Delta" for _u, asset, bucket in cfg.locked]
    principal += [f"Alts {b} Delta" for b in BUCKETS]
    principal += [f"{a} Delta" for a in cfg.assets] + ["Delta"]
    principal += [f"{a} Spot Delta" for a in cfg.assets]
    return (
        [(DESK, figure, False) for figure in desk + greeks]
        + [(PRINCIPAL, figure, False) for figure in greeks]
        + [(PRINCIPAL, figure, True) for figure in principal]
    )


def summary_labels(cfg: RiskConfig = DEFAULT) -> list[str]:
    """The labels of prices, desk and fund, which every date has."""
    d, f = cfg.desk_label, cfg.fund_label
    out = [f"{x} Price" for x in cfg.majors]
    out += [f"{d} {a} {side} Delta" for side in ("Spot", "Options") for a in cfg.assets]
    out += [f"{d} {a} {m}" for a in cfg.assets for m in MEASURE_NAMES]
    out += [f"{d} {m}" for m in MEASURE_NAMES] + [f"{d} ex-Alts Delta"]
    out += [f"{f} {a} Total {m}" for a in cfg.assets for m in MEASURE_NAMES]
    return out + [f"{f} Total {m}" for m in MEASURE_NAMES]


def pod_labels(pods: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """``label, always`` for every figure of the given pods."""
    figures = pods.sparkSession.createDataFrame(
        pod_figures(cfg), "kind string, figure string, always boolean")
    return pods.join(F.broadcast(figures), "kind").select(
        join_label(F.col("pod"), F.col("figure")).alias("label"), "always")


def metric_label(pods: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """``label, always`` for every label that the snapshot can have with the given pods."""
    summary = pods.sparkSession.createDataFrame(
        [(label, True) for label in summary_labels(cfg)], "label string, always boolean")
    return pod_labels(pods, cfg).unionByName(summary)


def always_labels(dates: DataFrame, pods: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every date with each label that it always has."""
    figures = [(kind, figure) for kind, figure, always in pod_figures(cfg) if always]
    own = pod_grid(dates, pods, ("figure",), figures).select(
        "as_of", join_label(F.col("pod"), F.col("figure")).alias("label"))
    return own.unionByName(fixed_grid(dates, ("label",), [(label,) for label in summary_labels(cfg)]))
