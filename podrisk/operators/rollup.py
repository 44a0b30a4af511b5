"""Roll-ups of contributions to pod, principal, desk and fund figures.

All figures are views of one aggregate, ``role_totals``: the sum of each
measure per (as_of, kind, pod, asset, bucket, side), with the reference price
leaves of the majors aggregated in the same pass. That table has at
most dates x pods x ~14 rows, however many positions feed it, so every roll-up
below is a small aggregation over it. Sums run in decimal arithmetic, so the
"exactly zero" tests are independent of partitioning and order.

Dense outputs (every date x a fixed grid) explode a literal array per date;
no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.functions import exact, to_double
from podrisk.operators.pods import PRINCIPAL

ALL = "ALL"


def role_totals(tagged: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Contribution totals and reference prices in one aggregate over tagged nodes.

    Rows with ``price_asset`` hold the greatest price of the principal's Core
    leaves of that major; the others are the contribution totals. Split with
    :func:`totals_of` and :func:`prices_of`.
    """
    s = cfg.measure_scale
    contributing = F.col("asset").isNotNull()
    return tagged.groupBy("as_of", "kind", "pod", "asset", "bucket", "side", "price_asset").agg(
        F.sum(F.when(contributing, exact(F.col("delta"), s))).alias("delta"),
        F.sum(F.when(contributing, exact(F.col("gamma"), s))).alias("gamma"),
        F.sum(F.when(contributing, exact(F.col("vega"), s))).alias("vega"),
        F.count(F.lit(1)).alias("nodes"),
        F.max("price").alias("price"),
    )


def totals_of(roles: DataFrame) -> DataFrame:
    """The contribution totals part of :func:`role_totals`."""
    return roles.where(F.col("asset").isNotNull()).select(
        "as_of", "kind", "pod", "asset", "bucket", "side", "delta", "gamma", "vega", "nodes")


def prices_of(roles: DataFrame, dates: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Reference prices per date and major from :func:`role_totals`; 0 and not found when absent."""
    leaves = roles.where(F.col("price_asset").isNotNull()).groupBy(
        "as_of", F.col("price_asset").alias("asset")).agg(F.max("price").alias("price"))
    grid = fixed_grid(dates, ("asset",), [(x,) for x in cfg.majors])
    return grid.join(leaves, ["as_of", "asset"], "left").select(
        "as_of", "asset",
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
        F.col("price").isNotNull().alias("found"),
    )


def _sum(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0)).alias(c)


def fixed_grid(dates: DataFrame, fields: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    """Every date crossed with a fixed list of rows, by exploding a literal array."""
    arr = F.array(*[
        F.struct(*[F.lit(v).cast("string").alias(f) for f, v in zip(fields, row)]) for row in rows
    ])
    return dates.select("as_of", F.explode(arr).alias("g")).select("as_of", *[f"g.{f}" for f in fields])


def pod_grid(dates: DataFrame, pods: DataFrame, fields: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    """Every date and pod with the fixed rows of the pod's kind, which each row begins with."""
    rows_of_kind = fixed_grid(dates, ("kind", *fields), rows)
    return rows_of_kind.join(pods, "kind").select("as_of", "pod", *fields)


def _fill(grid: DataFrame, values: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    joined = grid.join(values, keys, "left")
    return joined.select(*grid.columns, *[
        to_double(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in value_cols
    ])


def pod_major_deltas(totals: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Delta per desk pod, major and bucket, for groups with a contribution."""
    return (
        totals.where((F.col("kind") == "desk") & F.col("asset").isin(*cfg.majors))
        .groupBy("as_of", "pod", "asset", "bucket").agg(_sum("delta"))
        .select("as_of", "pod", "asset", "bucket", to_double(F.col("delta")).alias("delta"))
    )


def pod_alt_deltas(totals: DataFrame) -> DataFrame:
    """Alts Delta per desk pod and bucket, for groups with a contribution."""
    return (
        totals.where((F.col("kind") == "desk") & (F.col("asset") == "Alts"))
        .groupBy("as_of", "pod", "bucket").agg(_sum("delta"))
        .select("as_of", "pod", "bucket", to_double(F.col("delta")).alias("delta"))
    )


def pod_delta_levels(totals: DataFrame, kind: str = "desk") -> DataFrame:
    """Exact desk pod Deltas at three levels, with node counts, before the zero test.

    Levels: (pod, asset, bucket), (pod, asset, 'ALL'), (pod, 'ALL', 'ALL').
    """
    base = totals.where(F.col("kind") == kind)
    return (
        base.rollup("as_of", "pod", "asset", "bucket")
        .agg(_sum("delta"), F.sum("nodes").alias("nodes"), F.grouping_id().alias("gid"))
        # gid bits (as_of, pod, asset, bucket): keep 0 (full), 1 (no bucket), 3 (pod only)
        .where(F.col("gid").isin(0, 1, 3))
        .select(
            "as_of", "pod",
            F.coalesce(F.col("asset"), F.lit(ALL)).alias("asset"),
            F.coalesce(F.col("bucket"), F.lit(ALL)).alias("bucket"),
            "delta", "nodes",
        )
    )


def pod_delta_rollup(totals: DataFrame) -> DataFrame:
    """Desk pod Deltas at bucket, asset and pod level, non-zero figures only."""
    return (
        pod_delta_levels(totals).where(F.col("delta") != 0)
        .select("as_of", "pod", "asset", "bucket", to_double(F.col("delta")).alias("delta"))
    )


def principal_major_deltas(totals: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Principal Delta per major and bucket, for groups with a contribution."""
    return (
        totals.where((F.col("kind") == "principal") & F.col("asset").isin(*cfg.majors))
        .groupBy("as_of", "asset", "bucket").agg(_sum("delta"))
        .select("as_of", "asset", "bucket", to_double(F.col("delta")).alias("delta"))
    )


def principal_alt_deltas(totals: DataFrame) -> DataFrame:
    """Principal Alts Delta per bucket, special situations inside Core."""
    return (
        totals.where((F.col("kind") == "principal") & (F.col("asset") == "Alts"))
        .groupBy("as_of", "bucket").agg(_sum("delta"))
        .select("as_of", "bucket", to_double(F.col("delta")).alias("delta"))
    )


def principal_delta_grid(cfg: RiskConfig = DEFAULT) -> list[tuple[str, str]]:
    """The principal's 19 (asset, bucket) Delta figures, totals as 'ALL'."""
    rows = [(x, b) for x in cfg.majors for b in ("Core", "ETF", "Options")]
    rows += [(asset, bucket) for _u, asset, bucket in cfg.locked]
    rows += [("Alts", b) for b in ("Core", "Options", "RelativeValue")]
    rows += [(a, ALL) for a in cfg.assets]
    rows.append((ALL, ALL))
    return rows


def principal_delta_rollup(totals: DataFrame, dates: DataFrame, cfg: RiskConfig = DEFAULT,
                           pods: DataFrame | None = None) -> DataFrame:
    """All 19 principal Delta figures on every date, 0 where nothing contributes.

    With ``pods`` the figures are kept per principal pod (for labelling);
    without, they are summed over the principal pods.
    """
    keys = ["pod"] if pods is not None else []
    base = totals.where(F.col("kind") == "principal")
    levels = (
        base.rollup("as_of", *keys, "asset", "bucket").agg(_sum("delta"), F.grouping_id().alias("gid"))
        .where(F.col("gid").isin(0, 1, 3))
        .select("as_of", *keys, F.coalesce("asset", F.lit(ALL)).alias("asset"),
                F.coalesce("bucket", F.lit(ALL)).alias("bucket"), "delta")
    )
    rows = principal_delta_grid(cfg)
    if pods is not None:
        grid = pod_grid(dates, pods, ("asset", "bucket"), [(PRINCIPAL, *r) for r in rows])
    else:
        grid = fixed_grid(dates, ("asset", "bucket"), rows)
    return _fill(grid, levels, ["as_of", *keys, "asset", "bucket"], ["delta"])


def _option_greeks(totals: DataFrame, kind: str, keys: list[str], cfg: RiskConfig) -> DataFrame:
    sums = (
        totals.where((F.col("kind") == kind) & (F.col("bucket") == "Options") & F.col("asset").isin(*cfg.majors))
        .groupBy("as_of", *keys).agg(F.sum("gamma").alias("Gamma"), F.sum("vega").alias("Vega"))
    )
    long = sums.select("as_of", *keys, F.inline(F.array(
        F.struct(F.lit("Gamma").alias("measure"), F.col("Gamma").alias("value")),
        F.struct(F.lit("Vega").alias("measure"), F.col("Vega").alias("value")),
    )))
    return long.where(F.col("value").isNotNull() & (F.col("value") != 0)).select(
        "as_of", *keys, "measure", to_double(F.col("value")).alias("value")
    )


def pod_option_greeks(totals: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Gamma and Vega per desk pod and major from Options subtotals, non-zero only."""
    return _option_greeks(totals, "desk", ["pod", "asset"], cfg)


def principal_option_greeks(totals: DataFrame, cfg: RiskConfig = DEFAULT, by_pod: bool = False) -> DataFrame:
    """Gamma and Vega of the principal per major from Options subtotals, non-zero only."""
    return _option_greeks(totals, "principal", ["pod", "asset"] if by_pod else ["asset"], cfg)


def option_greek_groups(totals: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Exact Gamma and Vega per pod and major with node counts, before the zero test."""
    sums = (
        totals.where((F.col("bucket") == "Options") & F.col("asset").isin(*cfg.majors))
        .groupBy("as_of", "pod", "asset")
        .agg(F.sum("gamma").alias("Gamma"), F.sum("vega").alias("Vega"), F.sum("nodes").alias("nodes"))
    )
    return sums.select("as_of", "pod", "asset", "nodes", F.inline(F.array(
        F.struct(F.lit("Gamma").alias("measure"), F.coalesce(F.col("Gamma"), F.lit(0)).alias("value")),
        F.struct(F.lit("Vega").alias("measure"), F.coalesce(F.col("Vega"), F.lit(0)).alias("value")),
    )))


def spot_options_split(totals: DataFrame, dates: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Spot and Options Delta per scope (desk, principal) and asset; locked is in neither."""
    sums = totals.groupBy("as_of", F.col("kind").alias("scope"), "asset").agg(
        F.sum(F.when(F.col("side") == "spot", F.col("delta"))).alias("spot"),
        F.sum(F.when(F.col("side") == "options", F.col("delta"))).alias("options"),
    )
    grid = fixed_grid(dates, ("scope", "asset"), [(s, a) for s in ("desk", "principal") for a in cfg.assets])
    return _fill(grid, sums, ["as_of", "scope", "asset"], ["spot", "options"])


def desk_delta_summary(totals: DataFrame, dates: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Desk Delta per asset, overall and excluding Alts, each contribution counted once."""
    desk = totals.where(F.col("kind") == "desk")
    per_asset = desk.groupBy("as_of", "asset").agg(_sum("delta"))
    overall = desk.groupBy("as_of").agg(_sum("delta")).select("as_of", F.lit(ALL).alias("asset"), "delta")
    ex_alts = (
        desk.where(F.col("asset").isin(*cfg.majors)).groupBy("as_of").agg(_sum("delta"))
        .select("as_of", F.lit("EX_ALTS").alias("asset"), "delta")
    )
    values = per_asset.unionByName(overall).unionByName(ex_alts)
    grid = fixed_grid(dates, ("asset",), [(a,) for a in (*cfg.assets, ALL, "EX_ALTS")])
    return _fill(grid, values, ["as_of", "asset"], ["delta"])


def _measure_by_asset(rows: DataFrame, dates: DataFrame, measures: tuple[str, ...],
                      cfg: RiskConfig) -> DataFrame:
    """Sum of each measure per (as_of, asset) and overall, densified over assets and 'ALL'."""
    long = rows.select("as_of", "asset", F.inline(F.array(*[
        F.struct(F.lit(m.capitalize()).alias("measure"), F.col(m).alias("value")) for m in measures
    ])))
    per_asset = long.groupBy("as_of", "measure", "asset").agg(_sum("value"))
    overall = long.groupBy("as_of", "measure").agg(_sum("value")).select(
        "as_of", "measure", F.lit(ALL).alias("asset"), "value")
    grid = fixed_grid(dates, ("measure", "asset"),
                 [(m.capitalize(), a) for m in measures for a in (*cfg.assets, ALL)])
    return _fill(grid, per_asset.unionByName(overall), ["as_of", "measure", "asset"], ["value"])


def desk_greek_summary(totals: DataFrame, dates: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Desk Gamma and Vega per asset and overall; Alts has no rule and is 0."""
    desk = totals.where((F.col("kind") == "desk") & (F.col("bucket") == "Options")
                        & F.col("asset").isin(*cfg.majors))
    return _measure_by_asset(desk, dates, ("gamma", "vega"), cfg)


def fund_totals(totals: DataFrame, dates: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Desk plus principal Delta, Gamma and Vega per asset and overall."""
    return _measure_by_asset(totals, dates, ("delta", "gamma", "vega"), cfg)
