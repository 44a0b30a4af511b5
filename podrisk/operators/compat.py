"""The compat snapshot: the daily figures as the original report computed them.

The default snapshot is arithmetically consistent. This variant reproduces the
original report's numbers, for reconciling against figures produced before the
move to this engine:

* hierarchy text is matched untrimmed on the space-joined path, so subtotal
  patterns need the exported trailing space ('Options ', 'ETF ');
* repeated paths collapse per path (not per part), and a blank measure takes
  the preceding one in the order Gamma, Vega, Delta, Price;
* a blank value in a single-position term or an alt makes its totals blank
  (null), while pattern-matched subtotals skip blanks;
* alts are recognised by splitting the path on white space and bucketed by
  substring of the whole path;
* desk and fund summaries are re-aggregated from the pod labels: the desk
  total counts every bucket and every pod total (twice the sum), the desk
  ex-Alts total is twice the majors plus the alts, and overall Gamma and Vega
  are always 0;
* a major's price is read from the principal's Core leaf only when the Core
  subtotal exists (0 otherwise).

Everything stays long and keyed by as_of, as in the default snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.functions import hierarchy_path
from podrisk.operators.pods import DESK, PRINCIPAL
from podrisk.operators.rollup import fixed_grid, pod_grid
from podrisk.session import materialize
from podrisk.sources.risk_exports import HIERARCHY, MEASURES


def compat_nodes(current: DataFrame) -> DataFrame:
    """Nodes keyed by the space-joined path of untrimmed parts, measures filled across."""
    pathed = current.withColumn("path", hierarchy_path(*[F.col(c) for c in HIERARCHY]))
    aggs = [F.min_by(F.col(m), F.when(F.col(m).isNotNull(), F.col("line_seq"))).alias(m) for m in MEASURES]
    # The white-space tokens of the path, equal on every line of a path. Taken
    # as an aggregate, so filters on them stay above the aggregation instead of
    # being pushed into the scan with the whole path expression inlined.
    toks = F.any_value(F.split(F.btrim(F.col("path")), r"\s+")).alias("toks")
    nodes = pathed.groupBy("as_of", "path").agg(*aggs, toks).where(
        F.col("delta").isNotNull() | F.col("gamma").isNotNull()
        | F.col("vega").isNotNull() | F.col("price").isNotNull())
    vega = F.coalesce(F.col("vega"), F.col("gamma"))
    delta = F.coalesce(F.col("delta"), vega)
    price = F.coalesce(F.col("price"), delta)
    return nodes.select("as_of", "path", "toks", "gamma", vega.alias("vega"), delta.alias("delta"),
                        price.alias("price"))


def _prop_sum(c: Column) -> Column:
    """Sum that is null when any input is null (a blank poisons the total)."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def _terms(nodes: DataFrame, pods: DataFrame, cfg: RiskConfig) -> DataFrame:
    """Per node the (pod, asset, bucket, how) it feeds: scalar, skip-sum or poisoning sum."""
    book = cfg.crypto_book
    path = F.col("path")
    toks = F.col("toks")
    # Pattern-matched subtotals: '... {pod} Crypto {X} Options $' and the principal's ETF.
    p_pod, p_und, p_str = (
        F.regexp_extract(path, rf"(\S+) {book} (\S+) (Options|ETF) $", i) for i in (1, 2, 3))
    # The kinds of the pod that the path begins with, and of the pod in the pattern.
    for name, pod in (("kind", F.get(toks, 0)), ("p_kind", p_pod)):
        kinds = pods.select(F.col("pod").alias("_pod"), F.col("kind").alias(name)).distinct()
        nodes = nodes.join(kinds, pod == F.col("_pod"), "left").drop("_pod")
    t = [F.get(toks, i) for i in range(5)]
    n = F.size(toks)
    exact = path == F.array_join(toks, " ")
    desk = F.col("kind") == DESK
    principal = F.col("kind") == PRINCIPAL
    major = t[2].isin(*cfg.majors)

    pattern_hit = p_und.isin(*cfg.majors) & (
        ((p_str == "Options") & F.col("p_kind").isNotNull()) | ((p_str == "ETF") & (F.col("p_kind") == PRINCIPAL)))

    locked_rules = [
        (principal & exact & (n == 4) & (t[1] == book) & (t[2] == und) & (t[3] == "Locked"), asset, bucket)
        for und, asset, bucket in cfg.locked
    ]

    alt = (
        (n == 5) & F.col("kind").isNotNull() & path.startswith(F.concat(t[0], F.lit(f" {book}")))
        & (t[2] == t[4]) & ~t[2].isin(*cfg.alt_exclusions)
    )
    alt_bucket = (
        F.when(path.contains("Core") | (principal & path.contains("SpecialSits")), F.lit("Core"))
        .when(path.contains("Options"), F.lit("Options"))
        .when(path.contains("RelativeValue"), F.lit("RelativeValue"))
    )

    expr = (
        F.when(desk & exact & (n == 5) & (t[1] == book) & major & t[3].isin("Core", "RelativeValue")
               & (t[4] == t[2]), F.struct(t[0], t[2], t[3], F.lit("scalar")))
        .when(principal & exact & (n == 4) & (t[1] == book) & major & (t[3] == "Core"),
              F.struct(t[0], t[2], F.lit("Core"), F.lit("scalar")))
    )
    for cond, a, b in locked_rules:
        expr = expr.when(cond, F.struct(t[0], F.lit(a), F.lit(b), F.lit("scalar")))
    expr = expr.when(pattern_hit, F.struct(p_pod, p_und, p_str, F.lit("skip")))
    expr = expr.when(alt & alt_bucket.isNotNull(), F.struct(t[0], F.lit("Alts"), alt_bucket, F.lit("poison")))
    term = expr.alias("term")

    price_leaf = principal & exact & (n == 5) & (t[1] == book) & major & (t[3] == "Core") & (t[4] == t[2])
    core_sub = principal & exact & (n == 4) & (t[1] == book) & major & (t[3] == "Core")
    roles = nodes.select(
        "as_of", "delta", "gamma", "vega", "price", term,
        F.when(price_leaf, t[2]).alias("price_asset"), F.when(price_leaf, t[0]).alias("price_pod"),
        F.when(core_sub, t[2]).alias("core_asset"),
    )
    # Only nodes with a role: subtotals, position leaves and price leaves of the
    # configured pods. Written once; every figure below reads this narrow table.
    return materialize(roles.where(
        F.col("term").isNotNull() | F.col("price_asset").isNotNull() | F.col("core_asset").isNotNull()))


def _present_or_zero(dates: DataFrame, values: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Join per-date values onto all dates: 0 where a date has no rows, null kept where it was poisoned."""
    marked = values.withColumn("_present", F.lit(True))
    joined = dates.join(marked, keys, "left")
    return joined.select(*keys, F.when(F.col("_present").isNull(), F.lit(0.0)).otherwise(F.col(name)).alias(name))


def compat_snapshot(current: DataFrame, dates: DataFrame, pods: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The compat daily snapshot as (as_of, label, value); a blank total is a null value."""
    terms = _terms(compat_nodes(current), pods, cfg)
    fed = terms.where(F.col("term").isNotNull()).select(
        "as_of", F.col("term.col1").alias("pod"), F.col("term.col2").alias("asset"),
        F.col("term.col3").alias("bucket"), F.col("term.col4").alias("how"), "delta", "gamma", "vega")
    buckets = fed.groupBy("as_of", "pod", "asset", "bucket").agg(
        F.first("how").alias("how"),
        F.coalesce(F.sum("delta"), F.lit(0.0)).alias("skip"),
        _prop_sum(F.col("delta")).alias("poison"),
        F.coalesce(F.sum("gamma"), F.lit(0.0)).alias("gamma"),
        F.coalesce(F.sum("vega"), F.lit(0.0)).alias("vega"),
    ).select("as_of", "pod", "asset", "bucket",
             F.when(F.col("how") == "skip", F.col("skip")).otherwise(F.col("poison")).alias("value"),
             "gamma", "vega", "how")

    bucket_names = ("Core", "Options", "RelativeValue")
    desk_rows = [(DESK, a, b) for a in cfg.assets for b in bucket_names]
    princ_rows = [(PRINCIPAL, x, b) for x in cfg.majors for b in ("Core", "ETF", "Options")]
    princ_rows += [(PRINCIPAL, a, b) for _u, a, b in cfg.locked]
    princ_rows += [(PRINCIPAL, "Alts", b) for b in bucket_names]
    grid = fixed_grid(dates, ("kind", "asset", "bucket"), desk_rows + princ_rows).join(pods, "kind")
    cells = grid.join(buckets, ["as_of", "pod", "asset", "bucket"], "left").select(
        "as_of", "pod", "kind", "asset", "bucket",
        F.when(F.col("how").isNull(), F.lit(0.0)).otherwise(F.col("value")).alias("value"),
        F.coalesce(F.col("gamma"), F.lit(0.0)).alias("gamma"),
        F.coalesce(F.col("vega"), F.lit(0.0)).alias("vega"))
    # At most a few dozen rows per date; every output reads them.
    cells = materialize(cells)

    asset_tot = cells.groupBy("as_of", "pod", "kind", "asset").agg(_prop_sum(F.col("value")).alias("value"))
    pod_tot = asset_tot.groupBy("as_of", "pod", "kind").agg(_prop_sum(F.col("value")).alias("value"))

    def emitted(df: DataFrame) -> DataFrame:
        # Desk labels appear when not exactly 0 (a blank is "not 0"); the principal's always.
        return df.where((F.col("kind") == "principal") | F.col("value").isNull() | (F.col("value") != 0))

    def labelled(df: DataFrame, *parts) -> DataFrame:
        return df.select("as_of", F.concat_ws(" ", *parts).alias("label"), "value")

    rows = [
        labelled(emitted(cells), "pod", "asset", "bucket", F.lit("Delta")),
        labelled(emitted(asset_tot), "pod", "asset", F.lit("Delta")),
        labelled(emitted(pod_tot), "pod", F.lit("Delta")),
    ]
    greeks = cells.where((F.col("bucket") == "Options") & F.col("asset").isin(*cfg.majors)).select(
        "as_of", "pod", "kind", "asset", F.inline(F.array(
            F.struct(F.lit("Gamma").alias("measure"), F.col("gamma").alias("value")),
            F.struct(F.lit("Vega").alias("measure"), F.col("vega").alias("value")))))
    emitted_greeks = greeks.where(F.col("value") != 0)
    rows.append(labelled(emitted_greeks, "pod", "asset", F.lit("Options"), "measure"))

    # Prices: the Core leaf's (filled) price, read only when the Core subtotal exists.
    leaf_price = terms.where(F.col("price_asset").isNotNull()).groupBy(
        "as_of", F.col("price_asset").alias("asset")).agg(F.first("price").alias("price"))
    has_sub = terms.where(F.col("core_asset").isNotNull()).select(
        "as_of", F.col("core_asset").alias("asset")).distinct().withColumn("sub", F.lit(True))
    price_grid = fixed_grid(dates, ("asset",), [(x,) for x in cfg.majors])
    prices = price_grid.join(has_sub, ["as_of", "asset"], "left").join(leaf_price, ["as_of", "asset"], "left")
    rows.append(prices.select(
        "as_of", F.concat_ws(" ", "asset", F.lit("Price")).alias("label"),
        F.when(F.col("sub"), F.coalesce(F.col("price"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("value")))

    # Summary, re-aggregated from the pod labels as the original report did.
    d, f = cfg.desk_label, cfg.fund_label
    desk_cells = cells.where(F.col("kind") == "desk")
    p_cells = cells.where(F.col("kind") == "principal")
    asset_dates = fixed_grid(dates, ("asset",), [(a,) for a in cfg.assets])

    def per_asset(df: DataFrame) -> DataFrame:
        sums = df.groupBy("as_of", "asset").agg(_prop_sum(F.col("value")).alias("value"))
        return _present_or_zero(asset_dates, sums, ["as_of", "asset"], "value")

    desk_spot = per_asset(desk_cells.where(F.col("bucket").isin("Core", "RelativeValue")))
    desk_opt = per_asset(desk_cells.where(F.col("bucket") == "Options"))
    p_spot = per_asset(p_cells.where(F.col("bucket").isin("Core", "ETF", "RelativeValue")))
    desk_asset = per_asset(asset_tot.where(F.col("kind") == "desk"))
    k_asset = per_asset(asset_tot.where(F.col("kind") == "principal")).withColumnRenamed("value", "k")
    summary = [
        labelled(desk_spot, F.lit(d), "asset", F.lit("Spot Delta")),
        labelled(desk_opt, F.lit(d), "asset", F.lit("Options Delta")),
        labelled(desk_asset, F.lit(d), "asset", F.lit("Delta")),
    ]
    own_spot = pod_grid(dates, pods, ("asset",), [(PRINCIPAL, a) for a in cfg.assets]).join(p_spot, ["as_of", "asset"])
    summary.append(labelled(own_spot, "pod", "asset", F.lit("Spot Delta")))
    fund_asset = desk_asset.join(k_asset, ["as_of", "asset"]).select(
        "as_of", "asset", (F.col("value") + F.col("k")).alias("value"))
    summary.append(labelled(fund_asset, F.lit(f), "asset", F.lit("Total Delta")))

    def date_total(df: DataFrame, name: str) -> DataFrame:
        sums = df.groupBy("as_of").agg(_prop_sum(F.col("value")).alias(name))
        return _present_or_zero(dates, sums, ["as_of"], name)

    b_all = date_total(emitted(desk_cells), "b_all")
    b_ex = date_total(emitted(desk_cells).where(F.col("asset") != "Alts"), "b_ex")
    p_tot = date_total(emitted(pod_tot.where(F.col("kind") == "desk")), "p_tot")
    k_tot = date_total(pod_tot.where(F.col("kind") == "principal"), "k_tot")
    totals = b_all.join(b_ex, "as_of").join(p_tot, "as_of").join(k_tot, "as_of")
    summary.append(totals.select("as_of", F.inline(F.array(
        F.struct(F.lit(f"{d} Delta").alias("label"), (F.col("b_all") + F.col("p_tot")).alias("value")),
        F.struct(F.lit(f"{d} ex-Alts Delta").alias("label"), (F.col("b_ex") + F.col("p_tot")).alias("value")),
        F.struct(F.lit(f"{f} Total Delta").alias("label"),
                 (F.col("b_all") + F.col("p_tot") + F.col("k_tot")).alias("value")),
    ))))

    desk_g = emitted_greeks.where(F.col("kind") == "desk").groupBy("as_of", "asset", "measure").agg(
        F.sum("value").alias("dg"))
    k_g = emitted_greeks.where(F.col("kind") == "principal").groupBy("as_of", "asset", "measure").agg(
        F.sum("value").alias("kg"))
    g_grid = fixed_grid(dates, ("asset", "measure"), [(a, m) for a in cfg.assets for m in ("Gamma", "Vega")])
    g = (g_grid.join(desk_g, ["as_of", "asset", "measure"], "left").join(k_g, ["as_of", "asset", "measure"], "left")
         .select("as_of", "asset", "measure", F.coalesce(F.col("dg"), F.lit(0.0)).alias("dg"),
                 F.coalesce(F.col("kg"), F.lit(0.0)).alias("kg")))
    summary.append(g.select("as_of", F.concat_ws(" ", F.lit(d), "asset", "measure").alias("label"),
                            F.col("dg").alias("value")))
    summary.append(g.select("as_of", F.concat_ws(" ", F.lit(f), "asset", F.lit("Total"), "measure").alias("label"),
                            (F.col("dg") + F.col("kg")).alias("value")))
    # Overall Gamma and Vega: the original summary never fills them.
    summary.append(dates.select("as_of", F.inline(F.array(*[
        F.struct(F.lit(lbl).alias("label"), F.lit(0.0).alias("value"))
        for lbl in (f"{d} Gamma", f"{d} Vega", f"{f} Total Gamma", f"{f} Total Vega")]))))

    out = rows[0]
    for r in rows[1:] + summary:
        out = out.unionByName(r.select("as_of", "label", F.col("value").cast("double").alias("value")))
    return out
