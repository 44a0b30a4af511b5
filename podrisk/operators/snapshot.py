"""The daily risk snapshot: every figure of a date as (as_of, label, value) rows.

The snapshot is long, not wide: one row per emitted label. Sparse labels
(desk pod figures and pod Greeks) appear only when non-zero; the 65 dense
labels appear on every date. Every figure is a sum of contribution totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.functions import to_double
from podrisk.operators import rollup as R
from podrisk.operators.labels import always_labels, join_label, pod_labels
from podrisk.operators.pods import DESK, PRINCIPAL

SNAPSHOT_COLUMNS = ("as_of", "label", "value")
# Decimals to which figures are published: a smaller difference is no revision.
PUBLISHED_SCALE = 4


def _unless_all(c: str) -> Column:
    return F.when(F.col(c) != R.ALL, F.col(c))


def figure_labels(pod: Column, cfg: RiskConfig, measures: tuple[str, ...]) -> Column:
    """The labels that a row of contribution totals counts towards, each with the row's value for it."""
    kind, asset, bucket, side = (F.col(c) for c in ("kind", "asset", "bucket", "side"))
    desk, fund = F.lit(cfg.desk_label), F.lit(cfg.fund_label)
    major, options, on_desk = asset.isin(*cfg.majors), bucket == "Options", kind == DESK

    def row(label: Column, measure: str, when: Column | None = None) -> Column:
        figure = F.struct(label.alias("label"), F.col(measure).alias("value"))
        return figure if when is None else F.when(when, figure)

    rows = [
        row(join_label(pod, asset, bucket, "Delta"), "delta"),
        row(join_label(pod, asset, "Delta"), "delta"),
        row(join_label(pod, "Delta"), "delta"),
        row(join_label(pod, asset, "Spot Delta"), "delta", (kind == PRINCIPAL) & (side == "spot")),
        row(join_label(desk, asset, "Spot Delta"), "delta", on_desk & (side == "spot")),
        row(join_label(desk, asset, "Options Delta"), "delta", on_desk & (side == "options")),
        row(join_label(desk, "ex-Alts Delta"), "delta", on_desk & major),
    ]
    for measure in ("delta", "gamma", "vega"):
        if measure not in measures:
            continue
        name = measure.capitalize()
        rows += [
            row(join_label(desk, asset, name), measure, on_desk),
            row(join_label(desk, name), measure, on_desk),
            row(join_label(fund, asset, "Total", name), measure),
            row(join_label(fund, "Total", name), measure),
        ]
        if measure != "delta":
            rows.append(row(join_label(pod, asset, "Options", name), measure, options & major))
    return F.array_compact(F.array(*rows))


def daily_risk_snapshot(totals: DataFrame, prices: DataFrame | None, dates: DataFrame, pods: DataFrame,
                        cfg: RiskConfig = DEFAULT, measures=("delta", "gamma", "vega", "price")) -> DataFrame:
    """All emitted labels of every date, from one aggregation.

    Every contribution total is exploded to the labels it counts towards. The labels that a
    date always has join in as zeros; a label that is not always there is left out
    when it sums to exactly zero. ``measures`` restricts the snapshot to figures computed from those
    measures; ``("delta",)`` gives the Delta-only snapshot, which never touches the Greek and price columns.
    """
    figures = totals.select("as_of", F.inline(figure_labels(F.col("pod"), cfg, measures)))
    always = always_labels(dates, pods, cfg)
    if "price" not in measures:
        always = always.where(F.col("label").endswith("Delta"))
    else:
        always = always.where(~F.col("label").isin([f"{x} Price" for x in cfg.majors]))
    zeros = always.select("as_of", "label", F.lit(0).alias("value"), F.lit(True).alias("always"))
    summed = (
        figures.withColumn("always", F.lit(False)).unionByName(zeros)
        .groupBy("as_of", "label").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"), F.bool_or("always").alias("always"))
        .where(F.col("always") | (F.col("value") != 0))
        .select("as_of", "label", to_double(F.col("value")).alias("value"))
    )
    if "price" not in measures:
        return summed
    return summed.unionByName(prices.select("as_of", join_label(F.col("asset"), "Price").alias("label"), "price")
                              .withColumnRenamed("price", "value"))


def figure_revisions(snapshot: DataFrame) -> DataFrame:
    """The times at which a figure appeared, changed or vanished, numbered by date and label.

    ``snapshot`` has the figures of every state of a date, its ``as_of`` being a struct of the date, the number of the
    ``state``, when it became ``known_at`` and when the ``next`` one did. A figure that a state lacks has
    vanished there: ``value`` is null. ``previous`` is null where the state before had none.
    """
    value = F.round("value", PUBLISHED_SCALE) + F.lit(0.0)
    figures = snapshot.where(F.col("value").isNotNull()).select("as_of.*", "label", value.alias("value"))
    in_order = Window.partitionBy("as_of", "label").orderBy("state")
    before, after = F.lag("state").over(in_order), F.lead("state").over(in_order)
    known = figures.select(
        "*", F.when(before == F.col("state") - 1, F.lag("value").over(in_order)).alias("previous"),
        (F.col("next").isNotNull() & ~after.eqNullSafe(F.col("state") + 1)).alias("vanishes"))
    event = lambda at, was, now: F.struct(F.col(at).alias("known_at"), F.col(was).alias("previous"), now.alias("value"))
    events = F.array_compact(F.array(
        F.when(~F.col("previous").eqNullSafe(F.col("value")), event("known_at", "previous", F.col("value"))),
        F.when(F.col("vanishes"), event("next", "value", F.lit(None).cast("double")))))
    by_time = Window.partitionBy("as_of", "label").orderBy("known_at")
    return known.select("as_of", "label", F.inline(events)).select(
        "as_of", "label", "known_at", F.row_number().over(by_time).cast("long").alias("revision"), "previous", "value")


def densify_metrics(snapshot: DataFrame, dates: DataFrame, pods: DataFrame,
                    cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every always-emitted label on every date, 0 when nothing contributes."""
    return always_labels(dates, pods, cfg).join(snapshot, ["as_of", "label"], "left").select(
        "as_of", "label", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
    )


def drop_zero_metrics(totals: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Sparse labels left out because their sum was exactly zero although nodes contributed."""
    deltas = R.pod_delta_levels(totals).where((F.col("delta") == 0) & (F.col("nodes") > 0)).select(
        "as_of", join_label(F.col("pod"), _unless_all("asset"), _unless_all("bucket"), "Delta").alias("label"),
        F.col("nodes").alias("contributions"),
    )
    greeks = R.option_greek_groups(totals, cfg).where((F.col("value") == 0) & (F.col("nodes") > 0)).select(
        "as_of", join_label(F.col("pod"), F.col("asset"), "Options", F.col("measure")).alias("label"),
        F.col("nodes").alias("contributions"),
    )
    return deltas.unionByName(greeks)


def delta_only(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("label").endswith("Delta"))


def stack_detail_and_summary(snapshot: DataFrame, pods: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each snapshot row tagged 'Deltas' (a pod's own figures) or 'Summary' (desk, fund, prices)."""
    own = pod_labels(pods, cfg).select("label", F.lit("Deltas").alias("part")).distinct()
    return snapshot.join(own, "label", "left").select(
        "as_of", F.coalesce("part", F.lit("Summary")).alias("part"), "label", "value")


def wide_snapshot(report: DataFrame, labels: list[str]) -> DataFrame:
    """One row per date with one column per label; a label left out on a date is null.

    ``labels`` is the known label list, so the pivot needs no extra pass over
    the data to find its columns. Labels of the report outside the list are
    not shown. (as_of, label) is unique in the report, so ``first`` picks the
    one value of a cell.
    """
    return report.groupBy("as_of").pivot("label", labels).agg(F.first("value"))
