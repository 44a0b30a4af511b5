"""Risk roll-up jobs: each function reads the tables of a data folder and returns one result.

The data folder holds ``risk_lines`` (every loaded export line of every
delivery) and ``desk_pods`` (the configured pods). All jobs share one plan
shape: ingest the latest deliveries, collapse repeated paths to nodes, apply
the contribution rules, aggregate once, then take small views.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.operators import nodes as N
from podrisk.operators import rollup as R
from podrisk.operators import snapshot as S
from podrisk.operators import contributions as C
from podrisk.operators import exposure as E
from podrisk.operators import revisions as V
from podrisk.operators.labels import metric_label as _metric_label
from podrisk.operators.pods import pod_table
from podrisk.session import materialize, read_table
from podrisk.sources import risk_exports as X
from podrisk.sources.landing import lines_of_dates
from podrisk.sources.sinks import store_of
from podrisk.sources.versions import write_version


@dataclass
class RiskPlan:
    """The shared front of every risk job, built lazily from the tables."""

    lines: DataFrame
    current: DataFrame
    nodes: DataFrame
    dates: DataFrame
    pods: DataFrame
    cfg: RiskConfig

    @property
    def universe(self) -> DataFrame:
        """Nodes of the configured pods; lines of other pods are dropped before the shuffle."""
        nodes = N.first_measures_by_key(N.of_configured_pods(self.current, self.pods))
        return N.filter_pod_universe(nodes, self.pods, self.cfg)

    @property
    def contributions(self) -> DataFrame:
        return C.risk_contributions(self.universe, self.cfg)

    @cached_property
    def roles(self) -> DataFrame:
        """Contribution totals and price leaves, aggregated in one pass and computed once."""
        return materialize(R.role_totals(C.tag_roles(self.universe, self.cfg), self.cfg))

    @property
    def totals(self) -> DataFrame:
        """Contribution totals: every roll-up reads them."""
        return R.totals_of(self.roles)

    @property
    def prices(self) -> DataFrame:
        return R.prices_of(self.roles, self.dates, self.cfg)


def risk_plan_from(lines: DataFrame, desk_pods: DataFrame, cfg: RiskConfig = DEFAULT,
                   measures=X.MEASURES, trim: bool = True, files: DataFrame | None = None) -> RiskPlan:
    """The shared plan over given loaded lines and pod table; ``files`` are the deliveries that count."""
    files = X.dated_files(lines) if files is None else files
    current = X.ingest_risk_exports(lines, measures, trim, dedupe=False, files=files)
    nodes = N.first_measures_by_key(current, measures)
    dates = files.select("as_of").distinct()
    return RiskPlan(lines, current, nodes, dates, pod_table(desk_pods), cfg)


def risk_plan(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT,
              measures=X.MEASURES, trim: bool = True, only: list[date] | None = None) -> RiskPlan:
    """The shared plan over the ``risk_lines`` and ``desk_pods`` tables of a data folder.

    For chosen dates it reads their partitions of a copy by date, which takes in new files first.
    """
    lines = read_table(spark, data_dir, "risk_lines") if only is None else lines_of_dates(spark, data_dir, only)
    return risk_plan_from(lines, read_table(spark, data_dir, "desk_pods"), cfg, measures, trim)


# ---- ingest and nodes -------------------------------------------------------

def ingest_risk_exports(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Latest delivery of every export file, each line once, dated and normalised.

    The lines are landed as a table by date, of which a rerun writes a new version. Lines of files whose path holds no valid date go to a quarantine
    table; in strict mode the job fails instead, naming some of those files.
    """
    lines = read_table(spark, data_dir, "risk_lines")
    if strict:
        undated = X.quarantined_lines(lines).select("export_path").distinct()
        if not undated.isEmpty():
            sample = [r.export_path for r in undated.limit(5).collect()]
            raise ValueError(f"export files without a valid date in their path, e.g. {sample}")
    X.quarantined_lines(lines).write.mode("overwrite").parquet(store_of(spark, data_dir, "undated_export_lines"))
    current, files = landed_lines(lines)
    return write_version(current, store_of(spark, data_dir, "export_lines"), files.select("as_of"), date_folders=True, dealt=True)


def landed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean lines that the landed table holds, and the files that they come from."""
    files = X.dated_files(lines)
    return X.ingest_risk_exports(lines, files=files).drop("line_seq"), files


def date_from_path_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-of date held by the first eight digits of each export path."""
    return X.date_from_path_digits(read_table(spark, data_dir, "risk_lines"))


def hierarchy_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ingested export line with its hierarchy path and level."""
    lines = read_table(spark, data_dir, "risk_lines")
    return N.hierarchy_key(X.ingest_risk_exports(lines))


def first_measures_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One node per date and hierarchy path with the first non-null value of each measure."""
    return risk_plan(spark, data_dir).nodes


def select_exact_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core leaf Delta of each configured pod and major on every date."""
    p = risk_plan(spark, data_dir)
    return N.select_exact_path(p.nodes, p.pods, p.nodes.select("as_of").distinct(), p.cfg)


def select_subtotal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options and ETF subtotal nodes of the Crypto book."""
    p = risk_plan(spark, data_dir)
    return N.select_subtotal_rows(p.nodes, p.cfg)


def filter_pod_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the configured pods in the Crypto book, tagged with pod kind."""
    return risk_plan(spark, data_dir).universe


def filter_alt_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alt position leaves of the configured pods."""
    p = risk_plan(spark, data_dir)
    return N.filter_alt_positions(p.universe, p.cfg)


def classify_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset every underlier of the exports reports under."""
    lines = read_table(spark, data_dir, "risk_lines")
    return N.classify_asset(X.ingest_risk_exports(lines, measures=(), dedupe=False))


def classify_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alt positions with their strategy bucket."""
    p = risk_plan(spark, data_dir)
    return N.classify_strategy(N.filter_alt_positions(p.universe, p.cfg))


def risk_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contributing node with its asset, bucket and side."""
    return risk_plan(spark, data_dir).contributions


def sum_by_pattern(spark: SparkSession, data_dir: str, pattern: str = " BTC Options$",
                   measure: str = "delta") -> DataFrame:
    """Per date, one measure summed over the nodes whose path matches a pattern."""
    p = risk_plan(spark, data_dir)
    return N.sum_by_pattern(p.nodes, p.dates, pattern, measure)


def fill_across_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with blank measures filled from the preceding measure (compat view)."""
    return N.fill_across_measures(risk_plan(spark, data_dir).nodes)


def first_pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pod and major, the first Core path in sorted order and its Delta."""
    p = risk_plan(spark, data_dir)
    return N.first_pattern_match(p.nodes, p.pods, p.cfg)


def measure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures of every node as numbered rows."""
    return N.measure_matrix(risk_plan(spark, data_dir).nodes)


# ---- roll-ups ---------------------------------------------------------------

def pod_major_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta per desk pod, major and bucket."""
    p = risk_plan(spark, data_dir)
    return R.pod_major_deltas(p.totals, p.cfg)


def pod_alt_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alts Delta per desk pod and bucket."""
    return R.pod_alt_deltas(risk_plan(spark, data_dir).totals)


def pod_delta_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero desk pod Deltas at bucket, asset and pod level."""
    return R.pod_delta_rollup(risk_plan(spark, data_dir).totals)


def principal_major_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal Delta per major and bucket."""
    p = risk_plan(spark, data_dir)
    return R.principal_major_deltas(p.totals, p.cfg)


def principal_alt_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal Alts Delta per bucket."""
    return R.principal_alt_deltas(risk_plan(spark, data_dir).totals)


def principal_delta_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The principal's 19 Delta figures on every date."""
    p = risk_plan(spark, data_dir)
    return R.principal_delta_rollup(p.totals, p.dates, p.cfg)


def pod_option_greeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero Gamma and Vega per desk pod and major."""
    p = risk_plan(spark, data_dir)
    return R.pod_option_greeks(p.totals, p.cfg)


def principal_option_greeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero Gamma and Vega of the principal per major."""
    p = risk_plan(spark, data_dir)
    return R.principal_option_greeks(p.totals, p.cfg)


def spot_options_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot and Options Delta per scope and asset."""
    p = risk_plan(spark, data_dir)
    return R.spot_options_split(p.totals, p.dates, p.cfg)


def desk_delta_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Desk Delta per asset, overall and excluding Alts."""
    p = risk_plan(spark, data_dir)
    return R.desk_delta_summary(p.totals, p.dates, p.cfg)


def reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major prices from the principal's Core leaves."""
    return risk_plan(spark, data_dir).prices


def desk_greek_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Desk Gamma and Vega per asset and overall."""
    p = risk_plan(spark, data_dir)
    return R.desk_greek_summary(p.totals, p.dates, p.cfg)


def fund_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Desk plus principal Delta, Gamma and Vega per asset and overall."""
    p = risk_plan(spark, data_dir)
    return R.fund_totals(p.totals, p.dates, p.cfg)


def metric_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot label the configured pods can produce."""
    return _metric_label(pod_table(read_table(spark, data_dir, "desk_pods")))


# ---- snapshot ---------------------------------------------------------------

def snapshot_of(p: RiskPlan, measures=X.MEASURES) -> DataFrame:
    prices = p.prices if "price" in measures else None
    return S.daily_risk_snapshot(p.totals, prices, p.dates, p.pods, p.cfg, measures)


def daily_risk_snapshot(spark: SparkSession, data_dir: str, dates: list[date] | None = None) -> DataFrame:
    """The full daily risk metric set of every date, or of the given ones.

    It is also saved by date; a rerun replaces only the dates that it computes. For
    given dates no other date's lines are read.
    """
    snapshot = snapshot_of(risk_plan(spark, data_dir, only=dates))
    return write_version(snapshot, store_of(spark, data_dir, "daily_risk_snapshot"))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and corrected deliveries revised every figure of the daily snapshot.

    The snapshot is computed for all states of all dates at once. Each line is read and collapsed once, however
    many states it counts in: totals are carried from state to state by what changed.
    """
    lines = read_table(spark, data_dir, "risk_lines")
    states, deliveries = X.known_states(lines)
    p = risk_plan_from(lines, read_table(spark, data_dir, "desk_pods"), files=deliveries)
    roles = materialize(V.role_totals_by_state(C.tag_roles(p.universe, p.cfg), states, p.cfg))
    totals, prices = roles.where(F.col("asset").isNotNull()), R.prices_of(roles, states, p.cfg)
    return S.figure_revisions(S.daily_risk_snapshot(totals, prices, states, p.pods, p.cfg))


def densify_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every always-emitted label on every date."""
    p = risk_plan(spark, data_dir)
    return S.densify_metrics(snapshot_of(p), p.dates, p.pods, p.cfg)


def drop_zero_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse labels left out of the snapshot because they summed to exactly zero."""
    p = risk_plan(spark, data_dir)
    return S.drop_zero_metrics(p.totals, p.cfg)


def delta_only_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Delta labels of the snapshot, computed from the Delta column alone."""
    p = risk_plan(spark, data_dir, measures=("delta",))
    return S.delta_only(snapshot_of(p, measures=("delta",)))


def stack_detail_and_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows split into pod detail and summary parts."""
    p = risk_plan(spark, data_dir)
    return S.stack_detail_and_summary(snapshot_of(p), p.pods)


def daily_risk_snapshot_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily snapshot computed the way the original report did, defects included."""
    from podrisk.operators.compat import compat_snapshot

    lines = read_table(spark, data_dir, "risk_lines")
    files = X.dated_files(lines)
    current = X.ingest_risk_exports(lines, trim=False, dedupe=False, files=files)
    pods = pod_table(read_table(spark, data_dir, "desk_pods"))
    return compat_snapshot(current, files.select("as_of").distinct(), pods, DEFAULT)


# ---- explanation of changes and market risk ---------------------------------

def weekly_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positions behind each pod's change of Delta over a week, largest first."""
    p = risk_plan(spark, data_dir)
    return E.change_drivers(p.contributions, p.dates, p.cfg)


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day historical value at risk and volatility per pod, desk and fund."""
    p = risk_plan(spark, data_dir)
    return E.value_at_risk(p.contributions, p.nodes, p.dates, p.cfg)


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's value at risk beside what its positions gained or lost by the next export date."""
    p = risk_plan(spark, data_dir)
    return E.var_backtest(p.contributions, p.nodes, p.dates, p.cfg)


def stress_test(spark: SparkSession, data_dir: str, price_moves: tuple[float, ...] = (-30, -20, -10, 0, 10, 20, 30),
                vol_moves: tuple[float, ...] = (-20, 0, 20)) -> DataFrame:
    """Gains and losses of each pod, the desk and the fund under joint price and volatility moves."""
    return E.stress_results(risk_plan(spark, data_dir).contributions, price_moves, vol_moves)


def expiry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which Delta, Gamma and Vega of each pod runs off on which date."""
    return E.expiry_profile(risk_plan(spark, data_dir).universe)


def export_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and incomplete exports, by folder and date."""
    lines = read_table(spark, data_dir, "risk_lines")
    return X.export_coverage(lines, X.ingest_risk_exports(lines, measures=X.MEASURES))
