"""Hierarchy nodes of a risk export and the selections made on them.

A node is one distinct hierarchy path of one as-of date. Exports repeat paths
(several shards, re-stated lines); the node takes, per measure, the first
non-null value in file order and never sums repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.functions import hierarchy_level, hierarchy_path
from podrisk.operators.pods import DESK, PRINCIPAL
from podrisk.operators.rollup import pod_grid
from podrisk.sources.risk_exports import HIERARCHY, MEASURES

NODE_KEYS = ("as_of", *HIERARCHY)


def hierarchy_key(current: DataFrame) -> DataFrame:
    """Each export line with its space-joined hierarchy path and level."""
    path = hierarchy_path(*[F.col(c) for c in HIERARCHY])
    return current.select("export_path", "row_no", "as_of", path.alias("path"), "level")


def first_measures_by_key(current: DataFrame, measures=None) -> DataFrame:
    """One node per (as_of, path): the first non-null value of each measure.

    "First" is in (export_path, row_no) order, encoded in ``line_seq``. Each
    measure is resolved independently with ``min_by`` over a numeric key, so the
    aggregate stays a hash aggregate with map-side partial aggregation; a path
    repeated a million times in one file costs one buffer per task. Paths whose
    measures are all null are left out.
    """
    measures = [m for m in (measures or MEASURES) if m in current.columns]
    aggs = [
        F.min_by(F.col(m), F.when(F.col(m).isNotNull(), F.col("line_seq"))).alias(m)
        for m in measures
    ]
    nodes = current.groupBy(*NODE_KEYS).agg(*aggs)
    any_value = F.lit(False)
    for m in measures:
        any_value = any_value | F.col(m).isNotNull()
    level = hierarchy_level(*[F.col(c) for c in HIERARCHY])
    return nodes.where(any_value).select(*NODE_KEYS, level.alias("level"), *measures)


def with_path(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("path", hierarchy_path(*[F.col(c) for c in HIERARCHY]))


def select_exact_path(nodes: DataFrame, pods: DataFrame, dates: DataFrame,
                      cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Core leaf Delta of every configured pod and major on every date; 0 when absent."""
    grid = pod_grid(dates, pods, ("asset",), [(kind, x) for kind in (DESK, PRINCIPAL) for x in cfg.majors])
    leaves = nodes.where(
        (F.col("book") == cfg.crypto_book) & (F.col("strategy") == "Core")
        & (F.col("ticker") == F.col("underlier")) & F.col("underlier").isin(*cfg.majors)
    ).select("as_of", "pod", F.col("underlier").alias("asset"), "delta")
    return (
        grid.join(leaves, ["as_of", "pod", "asset"], "left")
        .select("as_of", "pod", "asset", F.coalesce(F.col("delta"), F.lit(0.0)).alias("delta"))
    )


def select_subtotal_rows(nodes: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Options and ETF subtotal nodes of the Crypto book; the contracts beneath are not kept."""
    return nodes.where(
        (F.col("level") == "subtotal") & (F.col("book") == cfg.crypto_book)
        & F.btrim(F.col("strategy"), F.lit(" ")).isin("Options", "ETF")
    ).select("as_of", "pod", "underlier", "strategy", *[m for m in MEASURES if m in nodes.columns])


def of_configured_pods(rows: DataFrame, pods: DataFrame) -> DataFrame:
    """Lines or nodes of the configured pods. Lines are best cut here, before they are shuffled."""
    return rows.join(pods.select("pod"), "pod", "left_semi")


def filter_pod_universe(nodes: DataFrame, pods: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Nodes of configured pods in the Crypto book, tagged with the pod's kind."""
    in_book = nodes.where(F.col("book") == cfg.crypto_book)
    measures = [m for m in MEASURES if m in nodes.columns]
    return in_book.join(pods, "pod", "inner").select(
        "as_of", "pod", "book", "underlier", "strategy", "ticker", "level", "kind", *measures
    )


def is_alt_leaf(cfg: RiskConfig = DEFAULT):
    return (
        (F.col("level") == "leaf") & (F.col("ticker") == F.col("underlier"))
        & ~F.col("underlier").isin(*cfg.alt_exclusions)
    )


def filter_alt_positions(universe: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Alt position leaves: ticker is the underlier itself, outside majors and index products."""
    measures = [m for m in MEASURES if m in universe.columns]
    return universe.where(is_alt_leaf(cfg)).select(
        "as_of", "pod", "kind", "underlier", "strategy", *measures
    )


def asset_of(underlier, cfg: RiskConfig = DEFAULT):
    """The asset an underlier reports under: a major, SOL for locked SOL, null for index products, else Alts."""
    expr = F.when(underlier.isin(*cfg.majors), underlier)
    for locked_underlier, asset, _bucket in cfg.locked:
        if locked_underlier not in cfg.majors:
            expr = expr.when(underlier == locked_underlier, F.lit(asset))
    return expr.when(underlier.isin(*cfg.index_products), F.lit(None).cast("string")).otherwise(F.lit("Alts"))


def classify_asset(current: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every distinct non-null underlier with the asset it reports under."""
    underliers = current.where(F.col("underlier").isNotNull()).select("underlier").distinct()
    return underliers.select("underlier", asset_of(F.col("underlier"), cfg).alias("asset"))


def classify_strategy(alts: DataFrame) -> DataFrame:
    """Alt positions bucketed by strategy; special situations are Core for a principal only."""
    s = F.col("strategy")
    bucket = (
        F.when(s == "Core", F.lit("Core"))
        .when(s == "RelativeValue", F.lit("RelativeValue"))
        .when(s == "Options", F.lit("Options"))
        .when((s == "SpecialSits") & (F.col("kind") == "principal"), F.lit("Core"))
    )
    return (
        alts.withColumn("bucket", bucket).where(F.col("bucket").isNotNull())
        .select("as_of", "pod", "kind", "underlier", "bucket", "delta")
    )


def sum_by_pattern(nodes: DataFrame, dates: DataFrame, pattern: str = " BTC Options$",
                   measure: str = "delta") -> DataFrame:
    """Per date, the sum of one measure over nodes whose path matches a regex; 0 if none."""
    matched = (
        with_path(nodes).where(F.col("path").rlike(pattern))
        .groupBy("as_of").agg(F.sum(F.col(measure)).alias("value"))
    )
    return dates.join(matched, "as_of", "left").select(
        "as_of", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
    )


def fill_across_measures(nodes: DataFrame) -> DataFrame:
    """Compat view: a blank measure takes the preceding one in the order Gamma, Vega, Delta, Price."""
    vega = F.coalesce(F.col("vega"), F.col("gamma"))
    delta = F.coalesce(F.col("delta"), vega)
    price = F.coalesce(F.col("price"), delta)
    return nodes.select(
        "as_of", *HIERARCHY, "gamma", vega.alias("vega"), delta.alias("delta"), price.alias("price")
    )


def first_pattern_match(nodes: DataFrame, pods: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per date, pod and major: the delta of only the first Core path in sorted order.

    The prefix test is an equality on the pod plus a prefix on the remaining
    path, so it runs on the hierarchy columns without a regex. The smallest path
    is found with ``min(struct(path, delta))`` per group.
    """
    pathed = with_path(of_configured_pods(nodes, pods))
    asset = None
    for x in cfg.majors:
        cond = F.col("path").startswith(F.concat(F.col("pod"), F.lit(f" {cfg.crypto_book} {x} Core")))
        asset = F.when(cond, F.lit(x)) if asset is None else asset.when(cond, F.lit(x))
    firsts = (
        pathed.withColumn("asset", asset).where(F.col("asset").isNotNull())
        .groupBy("as_of", "pod", "asset")
        .agg(F.min(F.struct("path", "delta")).alias("first"))
    )
    return firsts.select("as_of", "pod", "asset", "first.path", "first.delta")


def measure_matrix(nodes: DataFrame) -> DataFrame:
    """Each node's four measures as numbered rows: 0 gamma, 1 vega, 2 delta, 3 price."""
    order = ["gamma", "vega", "delta", "price"]
    rows = F.array(*[
        F.struct(F.lit(i).alias("measure_no"), F.lit(m).alias("measure"), F.col(m).alias("value"))
        for i, m in enumerate(order)
    ])
    return (
        with_path(nodes).select("as_of", "path", F.inline(rows))
        .select("as_of", "path", "measure_no", "measure", "value")
    )
