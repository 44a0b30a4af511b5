"""Contribution rules: which export nodes count toward which pod, asset, bucket and side.

The rules are a small ordered table; the first rule a node matches decides its
asset, bucket and side. They compile to one ``CASE WHEN`` chain evaluated
inside whole-stage codegen, so applying them is a projection, not a join.

=========  ==========  =====================  ========  ==========================
pod kind   underlier   strategy               level     -> asset, bucket, side
=========  ==========  =====================  ========  ==========================
desk       major X     Core, RelativeValue    leaf X    X, strategy, spot
any        major X     Options                subtotal  X, Options, options
principal  major X     Core, ETF              subtotal  X, strategy, spot
principal  locked      Locked                 subtotal  asset of lock, lock bucket, neither
any        alt U       Core, RelativeValue,   leaf U    Alts, strategy, options or spot
                       Options
principal  alt U       SpecialSits            leaf U    Alts, Core, spot
=========  ==========  =====================  ========  ==========================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.operators.nodes import is_alt_leaf

CONTRIBUTION_COLUMNS = (
    "as_of", "pod", "kind", "underlier", "strategy", "ticker",
    "asset", "bucket", "side", "delta", "gamma", "vega",
)


def _rule_columns(cfg: RiskConfig) -> tuple[Column, Column, Column, Column]:
    """(asset, bucket, side, keeps_greeks) as first-match CASE expressions."""
    kind, und, strat, level, ticker = (F.col(c) for c in ("kind", "underlier", "strategy", "level", "ticker"))
    major = und.isin(*cfg.majors)
    desk, principal = kind == "desk", kind == "principal"
    alt_leaf = is_alt_leaf(cfg)

    rules: list[tuple[Column, Column, Column, Column]] = [
        (desk & major & strat.isin("Core", "RelativeValue") & (level == "leaf") & (ticker == und),
         und, strat, F.lit("spot")),
        (major & (strat == "Options") & (level == "subtotal"),
         und, F.lit("Options"), F.lit("options")),
        (principal & major & strat.isin("Core", "ETF") & (level == "subtotal"),
         und, strat, F.lit("spot")),
    ]
    for locked_underlier, asset, bucket in cfg.locked:
        rules.append((principal & (und == locked_underlier) & (strat == "Locked") & (level == "subtotal"),
                      F.lit(asset), F.lit(bucket), F.lit("neither")))
    rules += [
        (alt_leaf & strat.isin("Core", "RelativeValue", "Options"),
         F.lit("Alts"), strat, F.when(strat == "Options", "options").otherwise("spot")),
        (principal & alt_leaf & (strat == "SpecialSits"),
         F.lit("Alts"), F.lit("Core"), F.lit("spot")),
    ]

    def chain(pick: int) -> Column:
        expr = None
        for rule in rules:
            expr = F.when(rule[0], rule[pick]) if expr is None else expr.when(rule[0], rule[pick])
        return expr

    # Gamma and Vega count only through the Options subtotal of a major (rule 2).
    greek_rule = rules[1][0] & ~rules[0][0]
    return chain(1), chain(2), chain(3), greek_rule


def price_leaf_asset(cfg: RiskConfig = DEFAULT) -> Column:
    """The major whose reference price a node carries: the principal's Core leaf of it, else null."""
    und = F.col("underlier")
    leaf = ((F.col("kind") == "principal") & (F.col("strategy") == "Core") & und.isin(*cfg.majors)
            & (F.col("ticker") == und))
    return F.when(leaf, und)


def tag_roles(universe: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Nodes that contribute or carry a reference price, with their rule columns.

    One projection serves both: ``asset``/``bucket``/``side`` from the
    contribution rules (null when the node contributes nothing) and
    ``price_asset`` for the principal's Core leaves of the majors. Aggregating
    both from one pass means the export lines are scanned and collapsed once.
    """
    asset, bucket, side, greeks = _rule_columns(cfg)
    # Every rule asks for one of these. Said on its own, it drops the lines of contracts before they are shuffled.
    universe = universe.where((F.col("level") == "subtotal") | (F.col("ticker") == F.col("underlier")))

    def measure(name: str, keep: Column | None = None) -> Column:
        if name not in universe.columns:
            return F.lit(None).cast("double").alias(name)
        return (F.when(keep, F.col(name)) if keep is not None else F.col(name)).alias(name)

    tagged = universe.select(
        "as_of", "pod", "kind", "underlier", "strategy", "ticker", "level",
        asset.alias("asset"), bucket.alias("bucket"), side.alias("side"),
        measure("delta"), measure("gamma", greeks), measure("vega", greeks), measure("price"),
        price_leaf_asset(cfg).alias("price_asset"),
    )
    return tagged.where(F.col("asset").isNotNull() | F.col("price_asset").isNotNull())


def risk_contributions(universe: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Contributing nodes of configured pods with their asset, bucket and side.

    ``universe`` is the output of ``filter_pod_universe``. A node that matches
    no rule contributes nothing. Gamma and Vega are kept only for the Options
    subtotal rule; measures missing from the input are null.
    """
    return tag_roles(universe, cfg).where(F.col("asset").isNotNull()).select(*CONTRIBUTION_COLUMNS)
