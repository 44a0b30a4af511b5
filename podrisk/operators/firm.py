"""Firm-level figures: combining the risk snapshot with the valuation series.

Everything here is keyed by ``as_of`` and joins small per-date tables (one row
per date and group, or per date and label), so the combination of any number
of dates is one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.operators.rollup import ALL


def chosen_workbooks(sliced: DataFrame) -> DataFrame:
    """Per date, the workbook whose path is smallest among that date's workbooks."""
    return sliced.groupBy("as_of").agg(F.min("source").alias("source"))


def passive_beta_delta(sliced: DataFrame, price_series: DataFrame, cfg: RiskConfig = DEFAULT,
                       blank_price: float | None = 0.0) -> DataFrame:
    """Sheet passive beta plus ``mining_units`` x the same workbook's BTC reference price.

    ``blank_price`` stands in for a price that is missing; None makes the result null.
    """
    pb = sliced.where(F.col("group_name") == "Passive Beta").select(
        "as_of", "source", F.col("value").alias("passive_beta"))
    prices = price_series.select("source", F.col("value").alias("btc_price"))
    joined = pb.join(prices, "source", "left").select(
        "as_of", "passive_beta", F.coalesce(F.col("btc_price"), F.lit(blank_price).cast("double")).alias("btc_price"))
    return joined.select(
        "as_of", "passive_beta", "btc_price",
        (F.col("passive_beta") + F.lit(cfg.mining_units) * F.col("btc_price")).alias("value"),
    )


def liquid_ventures_delta(sliced: DataFrame, principal_rollup: DataFrame) -> DataFrame:
    """Sheet Alts value minus the principal's Alts Delta; may be negative."""
    alts = sliced.where(F.col("group_name") == "Alts").select("as_of", F.col("value").alias("sheet_alts"))
    principal = principal_rollup.where((F.col("asset") == "Alts") & (F.col("bucket") == ALL)).select(
        "as_of", F.col("delta").alias("principal_alts"))
    return alts.join(principal, "as_of", "inner").select(
        "as_of", "sheet_alts", "principal_alts",
        (F.col("sheet_alts") - F.col("principal_alts")).alias("value"),
    )


def integrate_firm_metrics(passive: DataFrame, liquid: DataFrame, snapshot: DataFrame,
                           cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Passive beta, liquid ventures and the fund total including passive beta, per date."""
    total_label = f"{cfg.fund_label} Total Delta"
    fund_total = snapshot.where(F.col("label") == total_label).select("as_of", F.col("value").alias("fund"))
    with_total = passive.join(fund_total, "as_of", "left")
    pb_rows = with_total.select("as_of", F.inline(F.array(
        F.struct(F.lit("Passive Beta Delta").alias("label"), F.col("value").alias("value")),
        F.struct(F.lit(total_label).alias("label"),
                 (F.coalesce(F.col("fund"), F.lit(0.0)) + F.col("value")).alias("value")),
    )))
    lv_rows = liquid.select("as_of", F.lit("Liquid Ventures Delta").alias("label"), "value")
    return pb_rows.unionByName(lv_rows)


def merge_last_wins(earlier: DataFrame, later: DataFrame,
                    names: tuple[str, str] = ("snapshot", "firm")) -> DataFrame:
    """Union of two metric sets; on a shared (as_of, label) the later set's value is kept."""
    kept_earlier = earlier.join(later.select("as_of", "label"), ["as_of", "label"], "left_anti")
    return (
        kept_earlier.select("as_of", "label", "value", F.lit(names[0]).alias("source"))
        .unionByName(later.select("as_of", "label", "value", F.lit(names[1]).alias("source")))
    )


def daily_firm_report(snapshot: DataFrame, firm: DataFrame) -> DataFrame:
    """The snapshot with the firm-level figures replacing or adding rows."""
    return merge_last_wins(snapshot, firm).drop("source")


def validate_inputs(dates: DataFrame, files: DataFrame, sliced_chosen: DataFrame,
                    price_series: DataFrame, blank: DataFrame, prices: DataFrame) -> DataFrame:
    """Input gaps that would make a firm report wrong, one row per violation and date.

    ``sliced_chosen`` holds the chosen workbook per date; ``blank`` the blank
    Alts and Passive Beta members per workbook; ``prices`` the risk export
    reference prices with their ``found`` flag.
    """
    no_sheet = dates.join(files.select("as_of").distinct(), "as_of", "left_anti").select(
        "as_of", F.lit("no_sheet").alias("check"), F.lit("").alias("detail"))
    chosen = dates.join(sliced_chosen, "as_of", "inner")
    no_price = (
        chosen.join(price_series.select("source", "value"), "source", "left")
        .where(F.coalesce(F.col("value"), F.lit(0.0)) == 0)
        .select("as_of", F.lit("no_btc_price").alias("check"), F.col("source").alias("detail"))
    )
    blanks = (
        chosen.join(blank.where(F.col("group_name").isin("Alts", "Passive Beta")), "source", "inner")
        .select("as_of", F.lit("blank_member").alias("check"),
                F.concat_ws(":", F.col("group_name"), F.col("ticker")).alias("detail"))
    )
    no_leaf = prices.where(~F.col("found")).select(
        "as_of", F.lit("no_price_leaf").alias("check"), F.col("asset").alias("detail"))
    return no_sheet.unionByName(no_price).unionByName(blanks).unionByName(no_leaf)


def enforce(violations: DataFrame, strict: bool) -> DataFrame:
    """In strict mode, fail when any violation exists; otherwise return them."""
    if strict and not violations.isEmpty():
        sample = violations.limit(5).collect()
        raise ValueError(f"input violations found, e.g. {sample}")
    return violations
