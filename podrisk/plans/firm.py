"""Firm report jobs: the risk snapshot combined with the valuation series, daily and weekly.

Reads ``risk_lines``, ``desk_pods``, ``archive_files``, ``sheet_lines`` and,
for the report layout, ``report_cells``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.operators import firm as FM
from podrisk.operators import rollup as R
from podrisk.operators import valuation as V
from podrisk.operators import weekly as W
from podrisk.operators.exposure import exposure_by_coin, reconcile_sources
from podrisk.operators.labels import metric_label
from podrisk.plans.risk import RiskPlan, daily_risk_snapshot_compat, risk_plan, snapshot_of
from podrisk.plans.valuation import ValuationPlan, compat_series, valuation_plan
from podrisk.session import date_table, materialize, read_table
from podrisk.sources.sinks import store_of
from podrisk.sources.versions import write_version


@dataclass
class FirmPlan:
    risk: RiskPlan
    val: ValuationPlan
    cfg: RiskConfig

    @cached_property
    def snapshot(self) -> DataFrame:
        return materialize(snapshot_of(self.risk))

    @property
    def sliced(self) -> DataFrame:
        return V.slice_series(self.val.group_series)

    @property
    def passive(self) -> DataFrame:
        return FM.passive_beta_delta(self.sliced, self.val.price_series, self.cfg)

    @property
    def liquid(self) -> DataFrame:
        rollup = R.principal_delta_rollup(self.risk.totals, self.risk.dates, self.cfg)
        return FM.liquid_ventures_delta(self.sliced, rollup)

    @property
    def firm(self) -> DataFrame:
        return FM.integrate_firm_metrics(self.passive, self.liquid, self.snapshot, self.cfg)

    @cached_property
    def report(self) -> DataFrame:
        """The daily firm report, computed once: the weekly views read it twice."""
        return materialize(FM.daily_firm_report(self.snapshot, self.firm))

    @property
    def violations(self) -> DataFrame:
        chosen = FM.chosen_workbooks(self.sliced)
        blank = V.blank_members(self.val.groups, self.val.lookup).join(
            self.val.files.select("file_id", "source"), "file_id", "inner")
        return FM.validate_inputs(self.risk.dates, self.val.files, chosen, self.val.price_series,
                                  blank, self.risk.prices)


def firm_plan(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT,
              only: list[date] | None = None) -> FirmPlan:
    """The shared plan of the firm jobs, for all dates or ``only`` some."""
    return FirmPlan(risk_plan(spark, data_dir, cfg, only=only), valuation_plan(spark, data_dir, cfg, only=only), cfg)


def validate_inputs(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Input gaps that would make a firm report wrong; strict mode fails on any."""
    return FM.enforce(firm_plan(spark, data_dir).violations, strict)


def passive_beta_delta(spark: SparkSession, data_dir: str,
                       mining_units: int = DEFAULT.mining_units) -> DataFrame:
    """Passive beta exposure per date, with so many units of BTC added for mining."""
    cfg = DEFAULT.with_(mining_units=mining_units)
    val = valuation_plan(spark, data_dir, cfg)
    return FM.passive_beta_delta(V.slice_series(val.group_series), val.price_series, cfg)


def liquid_ventures_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquid ventures exposure per date."""
    return firm_plan(spark, data_dir).liquid


def integrate_firm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firm-level figures added to each day's snapshot."""
    return firm_plan(spark, data_dir).firm


def daily_firm_report(spark: SparkSession, data_dir: str, dates: list[date] | None = None) -> DataFrame:
    """The full daily firm metric set of every date, or of the given ones.

    The report and the input gaps behind it are also saved by date; a rerun
    replaces only the dates that it computes.
    """
    p = firm_plan(spark, data_dir, only=dates)
    write_version(p.report, store_of(spark, data_dir, "daily_firm_report"))
    write_version(p.violations, store_of(spark, data_dir, "input_violations"), p.risk.dates)
    return p.report


def daily_firm_report_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firm report computed the way the original report did, defects included.

    A figure that a blank sheet cell makes unknown is null.
    """
    snapshot = materialize(daily_risk_snapshot_compat(spark, data_dir))
    series = materialize(compat_series(valuation_plan(spark, data_dir)))
    priced = F.col("metric") == DEFAULT.price_header
    sliced = V.slice_series(series.where(~priced))
    passive = FM.passive_beta_delta(sliced, series.where(priced), DEFAULT, blank_price=None)
    principals = read_table(spark, data_dir, "desk_pods").where(F.col("kind") == "principal")
    alts = snapshot.join(principals.select(F.concat("pod", F.lit(" Alts Delta")).alias("label")), "label", "left_semi")
    rollup = alts.groupBy("as_of").agg(F.sum("value").alias("delta")).select(
        "as_of", F.lit("Alts").alias("asset"), F.lit(R.ALL).alias("bucket"), "delta")
    firm = FM.integrate_firm_metrics(passive, FM.liquid_ventures_delta(sliced, rollup), snapshot)
    return FM.daily_firm_report(snapshot, firm)


def metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each firm metric with its change since the day before and the week before."""
    return W.metric_changes(firm_plan(spark, data_dir).report)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's spot Delta in the exports beside its market value in the day's workbook."""
    p = firm_plan(spark, data_dir)
    return reconcile_sources(p.risk.contributions, p.risk.dates, FM.chosen_workbooks(p.sliced),
                             p.val.groups, p.val.lookup, p.val.files)


def firm_exposure_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firm's total exposure to each coin: desk, principal and passive beta holdings, largest first."""
    p = firm_plan(spark, data_dir)
    books = FM.chosen_workbooks(p.sliced).join(p.val.files.select("source", "file_id"), "source")
    members = (
        p.val.groups.where(F.col("group_name") == "Passive Beta").join(p.val.lookup, ["file_id", "ticker"])
        .join(books, "file_id").select("as_of", "ticker", "value")
    )
    return exposure_by_coin(p.risk.contributions, members, p.passive, p.cfg)


def merge_metrics_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and firm figures merged, the firm figures winning."""
    p = firm_plan(spark, data_dir)
    return FM.merge_last_wins(p.snapshot, p.firm)


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each firm metric beside its value seven days earlier."""
    p = firm_plan(spark, data_dir)
    return W.week_over_week(p.report, p.cfg)


def report_cell_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly report cell's value on every report date."""
    p = firm_plan(spark, data_dir)
    return W.report_cell_feed(W.week_over_week(p.report, p.cfg), read_table(spark, data_dir, "report_cells"))


def prior_week_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export date with the date a week earlier."""
    p = risk_plan(spark, data_dir)
    return W.prior_week_date(p.dates, p.cfg)


def weekly_report(spark: SparkSession, data_dir: str, report_dates: list | None = None,
                  strict: bool = False) -> DataFrame:
    """Each report figure of the report dates beside the same figure a week earlier.

    The values of the report's cells are also saved by date. In strict mode the job
    fails if a report date has no data a week earlier.
    """
    chosen = read = None
    if report_dates is not None:
        chosen = date_table(spark, report_dates)
        read = sorted({*report_dates, *(d - timedelta(days=DEFAULT.lag_days) for d in report_dates)})
    p = firm_plan(spark, data_dir, only=read)
    report = p.report
    wow = W.week_over_week(report, p.cfg)
    if strict:
        dates = report.select("as_of").distinct()
        missing = W.missing_prior_dates(chosen if chosen is not None else dates, dates, p.cfg)
        if not missing.isEmpty():
            raise ValueError(f"report dates without data {p.cfg.lag_days} days earlier: "
                             f"{[r.as_of for r in missing.limit(10).collect()]}")
    layout = read_table(spark, data_dir, "report_cells")
    cells = W.report_cell_feed(wow, layout)
    if chosen is not None:
        cells = cells.join(chosen, "as_of", "left_semi")
    write_version(cells, store_of(spark, data_dir, "weekly_report_cells"))
    return W.weekly_report(wow, layout, chosen)


def report_labels(pods: DataFrame, cfg: RiskConfig = DEFAULT) -> list[str]:
    """Every label of the daily firm report, sorted: the snapshot's and the two firm figures.

    They become columns, so there can only be as many as a table may have.
    """
    labels = metric_label(pods, cfg).select("label").distinct().collect()
    return sorted(r.label for r in labels) + ["Passive Beta Delta", "Liquid Ventures Delta"]


def wide_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily firm report with one row per date and one column per label."""
    from podrisk.operators.snapshot import wide_snapshot as _wide

    p = firm_plan(spark, data_dir)
    return _wide(p.report, report_labels(p.risk.pods, p.cfg))
