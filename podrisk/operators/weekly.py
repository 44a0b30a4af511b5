"""Week-over-week comparison and the report cell feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.session import broadcast_if_small

MAX_CELLS = 100_000


def week_over_week(report: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each label of each report date beside its value exactly ``lag_days`` earlier.

    Built as a union of the current rows and the rows shifted forward by the
    lag, aggregated on (as_of, label): one shuffle with map-side combine, no
    self-join. Only dates of the report appear as ``as_of``.
    """
    current = report.select(
        "as_of", "label", F.col("value").alias("current"), F.lit(None).cast("double").alias("prior"))
    shifted = report.select(
        F.date_add("as_of", cfg.lag_days).alias("as_of"), "label",
        F.lit(None).cast("double").alias("current"), F.col("value").alias("prior"))
    paired = current.unionByName(shifted).groupBy("as_of", "label").agg(
        F.max("current").alias("current"), F.max("prior").alias("prior"),
    )
    report_dates = report.select("as_of").distinct()
    return (
        paired.join(report_dates, "as_of", "left_semi")
        .select("as_of", "label", "current", "prior")
    )


def prior_week_date(dates: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each date with the date ``lag_days`` earlier, as a date, as ddMMyyyy and as ISO text."""
    prior = F.date_sub("as_of", cfg.lag_days)
    return dates.select(
        "as_of", prior.alias("prior"),
        F.date_format(prior, "ddMMyyyy").alias("prior_ddmmyyyy"),
        F.date_format(prior, "yyyy-MM-dd").alias("prior_iso"),
    )


def report_cell_feed(wow: DataFrame, cells: DataFrame) -> DataFrame:
    """Each report cell's value on each date: current or prior by the cell's period."""
    layout = broadcast_if_small(cells.select("cell", "section", "label", "period"), MAX_CELLS)
    joined = wow.join(layout, "label", "inner")
    value = F.when(F.col("period") == "current", F.col("current")).otherwise(F.col("prior"))
    return joined.select("as_of", "cell", "section", "label", "period", value.alias("value")).where(
        F.col("value").isNotNull())


def weekly_report(wow: DataFrame, cells: DataFrame, report_dates: DataFrame | None = None) -> DataFrame:
    """Report labels of each report date with current and prior values; empty pairs left out."""
    labels = broadcast_if_small(cells.select("label").distinct(), MAX_CELLS)
    out = wow.join(labels, "label", "left_semi")
    if report_dates is not None:
        out = out.join(report_dates.select("as_of"), "as_of", "left_semi")
    return out.where(F.col("current").isNotNull() | F.col("prior").isNotNull()).select(
        "as_of", "label", "current", "prior")


def missing_prior_dates(report_dates: DataFrame, all_dates: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Report dates with no data ``lag_days`` earlier."""
    prior = all_dates.select(F.date_add("as_of", cfg.lag_days).alias("as_of"))
    return report_dates.join(prior, "as_of", "left_anti")


def metric_changes(report: DataFrame) -> DataFrame:
    """Each figure of each date with its change since exactly one and seven days earlier.

    A change is null when the earlier date lacks the figure: gaps are not
    bridged. Earlier figures are shifted onto the later date and aggregated
    with it, so each figure is shuffled by its key and no table joins itself.
    """
    def shifted(days: int, into: str) -> DataFrame:
        columns = [F.col("value").alias(c) if c == into else F.lit(None).cast("double").alias(c)
                   for c in ("value", "day_before", "week_before")]
        return report.select(F.date_add("as_of", days).alias("as_of"), "label", F.lit(days == 0).alias("shown"), *columns)

    both = shifted(0, "value").unionByName(shifted(1, "day_before")).unionByName(shifted(7, "week_before"))
    figures = both.groupBy("as_of", "label").agg(
        F.bool_or("shown").alias("shown"), *[F.max(c).alias(c) for c in ("value", "day_before", "week_before")])
    return figures.where("shown").select(
        "as_of", "label", "value",
        F.round(F.col("value") - F.col("day_before"), 4).alias("day_change"),
        F.round(F.col("value") - F.col("week_before"), 4).alias("week_change"))
