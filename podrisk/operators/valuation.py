"""Valuation-sheet operators: ticker look-ups, the alt section, ticker groups and series.

Row order inside a workbook carries meaning (section markers, "first row
wins" look-ups), so every operator keys on (file_id, row_no). Look-ups are
per-(file, ticker) aggregates with numeric ``min_by`` keys; the per-file
marker positions are a per-file aggregate joined back, never a window over a
whole workbook.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig

GROUPS = ("BTC", "ETH", "SOL", "Alts", "Passive Beta")
SERIES_COLUMNS = ("as_of", "source", "group_name", "metric", "value")


def workbook_files(ingested: DataFrame) -> DataFrame:
    """One row per ingested workbook: file_id, as_of, source."""
    return ingested.select("file_id", "as_of", "source").distinct()


def lookup_ticker_metric(ingested: DataFrame) -> DataFrame:
    """Per workbook and ticker, the market value of the first row holding it, blank or not."""
    return (
        ingested.where(F.col("ticker").isNotNull())
        .groupBy("file_id", "ticker")
        .agg(F.min("row_no").alias("row_no"), F.min_by("market_value", "row_no").alias("value"))
    )


def distinct_in_order(ingested: DataFrame) -> DataFrame:
    """Distinct tickers of each workbook with their first row and first-seen ordinal."""
    firsts = (
        ingested.where(F.col("ticker").isNotNull())
        .groupBy("file_id", "ticker").agg(F.min("row_no").alias("first_row"))
    )
    # One workbook's distinct tickers per window partition: bounded by a sheet's size.
    by_file = Window.partitionBy("file_id").orderBy("first_row")
    return firsts.withColumn("ordinal", F.row_number().over(by_file).cast("long"))


def section_between_markers(firsts: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Tickers first seen after the start marker and before the stop marker of each workbook."""
    markers = firsts.groupBy("file_id").agg(
        F.min(F.when(F.col("ticker") == cfg.section_start, F.col("first_row"))).alias("start"),
        F.min(F.when(F.col("ticker") == cfg.section_stop, F.col("first_row"))).alias("stop"),
    )
    joined = firsts.join(markers, "file_id", "inner")
    inside = (
        (F.col("first_row") > F.col("start"))
        & (F.col("stop").isNull() | (F.col("first_row") < F.col("stop")))
        & ~F.col("ticker").isin(*cfg.section_skip)
    )
    return joined.where(inside).select("file_id", "ticker", "first_row")


def classify_ticker_group(section: DataFrame, files: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The five ticker groups of each workbook: BTC, ETH, SOL, Alts and Passive Beta."""
    fixed_rows = [(x, x) for x in cfg.majors] + [("Passive Beta", t) for t in cfg.passive_fixed]
    fixed = F.array(*[F.struct(F.lit(g).alias("group_name"), F.lit(t).alias("ticker")) for g, t in fixed_rows])
    fixed_members = files.select("file_id", F.inline(fixed))
    t = F.col("ticker")
    passive = t.endswith(cfg.passive_suffix)
    from_section = section.select(
        "file_id",
        F.when(passive, F.lit("Passive Beta"))
        .when(~t.isin(*cfg.majors) & ~t.startswith("Total "), F.lit("Alts")).alias("group_name"),
        "ticker",
    ).where(F.col("group_name").isNotNull())
    return fixed_members.unionByName(from_section).distinct()


def _group_grid(files: DataFrame, groups: Column) -> DataFrame:
    return files.select("file_id", "as_of", "source", F.explode(groups).alias("group_name"))


def ticker_group_series(groups: DataFrame, lookup: DataFrame, files: DataFrame,
                        cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Market value per workbook and derived group; blank members are skipped and counted."""
    members = groups.join(lookup, ["file_id", "ticker"], "left")
    sums = members.groupBy("file_id", "group_name").agg(
        F.sum("value").alias("value"),
        F.count(F.when(F.col("row_no").isNotNull() & F.col("value").isNull(), F.lit(1))).alias("skipped"),
    )
    grid = _group_grid(files, F.array(*[F.lit(g) for g in GROUPS]))
    return grid.join(sums, ["file_id", "group_name"], "left").select(
        "as_of", "source", "group_name", F.lit(cfg.market_value_header).alias("metric"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
        F.coalesce(F.col("skipped"), F.lit(0)).cast("long").alias("skipped"),
    )


def blank_members(groups: DataFrame, lookup: DataFrame) -> DataFrame:
    """Group members present in their workbook whose market value cell is blank."""
    return (
        groups.join(lookup, ["file_id", "ticker"], "inner")
        .where(F.col("value").isNull()).select("file_id", "group_name", "ticker")
    )


def group_names(group_members: DataFrame) -> Column:
    """All group names as one array, found while the query runs."""
    return group_members.agg(F.collect_set("group_name")).scalar()


def caller_group_series(group_members: DataFrame, lookup: DataFrame, files: DataFrame,
                        cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Market value per workbook for caller-defined, possibly overlapping, ticker groups."""
    members = group_members.select("group_name", "ticker").distinct()
    sums = (
        lookup.join(members, "ticker", "inner")
        .groupBy("file_id", "group_name").agg(F.sum("value").alias("value"))
    )
    grid = _group_grid(files, group_names(group_members))
    return grid.join(sums, ["file_id", "group_name"], "left").select(
        "as_of", "source", "group_name", F.lit(cfg.market_value_header).alias("metric"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
    )


def reference_price_series(ingested: DataFrame, files: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The BTC reference price of each workbook, from its first BTC row; 0 when missing."""
    btc = (
        ingested.where(F.col("ticker") == "BTC")
        .groupBy("file_id").agg(F.min_by("reference_price", "row_no").alias("value"))
    )
    return files.join(btc, "file_id", "left").select(
        "as_of", "source", F.lit("BTC").alias("group_name"), F.lit(cfg.price_header).alias("metric"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
    )


def slice_series(series: DataFrame) -> DataFrame:
    """One value per date and group: the one of the workbook with the smallest source path."""
    picked = series.groupBy("as_of", "group_name").agg(
        F.min(F.struct("source", "value")).alias("first")
    )
    return picked.select("as_of", "group_name", "first.source", "first.value")


def append_series(group_series: DataFrame, price_series: DataFrame) -> DataFrame:
    """The group series and the price series stacked into one long series."""
    return group_series.select(*SERIES_COLUMNS).unionByName(price_series.select(*SERIES_COLUMNS))


def metric_series(selected: DataFrame, sheet_lines: DataFrame, group_members: DataFrame,
                  metrics: list[str] | None = None) -> DataFrame:
    """Per workbook, caller group and metric, the members' cells summed.

    ``selected`` has ``file_id, path, dir_date``; workbooks without a folder
    date are left out. A ticker counts by its first row in the workbook, and a
    repeated header by its first cell there. Blank cells and absent tickers add
    nothing; every metric that a workbook has gives a row for every group.
    """
    files = selected.where(F.col("dir_date").isNotNull()).select(
        "file_id", F.col("dir_date").alias("as_of"), F.col("path").alias("source"))
    rows = sheet_lines.join(files.select("file_id"), "file_id", "left_semi")
    wanted = F.lit(True) if metrics is None else F.col("metric").isin(metrics)
    present = rows.select("file_id", F.explode(F.array_distinct("cells.header")).alias("metric")).where(
        F.col("metric").isNotNull() & wanted).distinct()
    members = group_members.select("group_name", "ticker").distinct()
    first_rows = (
        rows.join(members, "ticker", "left_semi")
        .groupBy("file_id", "ticker").agg(F.min_by("cells", "row_no").alias("cells"))
    )
    first_cells = F.expr("filter(cells, (c, i) -> array_position(cells.header, c.header) = i + 1)")
    sums = (
        first_rows.select("file_id", "ticker", F.inline(first_cells)).withColumnRenamed("header", "metric")
        .where(wanted).join(members, "ticker")
        .groupBy("file_id", "group_name", "metric").agg(F.sum("value").alias("value"))
    )
    grid = present.withColumn("group_name", F.explode(group_names(group_members)))
    return grid.join(sums, ["file_id", "group_name", "metric"], "left").join(files, "file_id").select(
        "as_of", "source", "group_name", "metric", F.coalesce("value", F.lit(0.0)).alias("value"))


def compat_group_series(section: DataFrame, lookup: DataFrame, files: DataFrame,
                        cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Group values as first reported: members may count twice, and one blank member voids its group.

    Majors and totals inside the alt section count as alts, and a passive
    ticker of a major counts once more when it stands in the section.
    """
    in_section = section.select(
        "file_id", F.when(F.col("ticker").endswith(cfg.passive_suffix), "Passive Beta").otherwise("Alts")
        .alias("group_name"), "ticker")
    fixed = [(x, x) for x in cfg.majors] + [("Passive Beta", t) for t in cfg.passive_fixed]
    always = files.select("file_id", F.inline(F.array(*[
        F.struct(F.lit(g).alias("group_name"), F.lit(t).alias("ticker")) for g, t in fixed])))
    sums = always.unionByName(in_section).join(lookup, ["file_id", "ticker"]).groupBy("file_id", "group_name").agg(
        F.sum("value").alias("total"), F.count_if(F.col("value").isNull()).alias("blanks"))
    value = F.when(F.col("blanks").isNull(), 0.0).when(F.col("blanks") == 0, F.col("total"))
    grid = _group_grid(files, F.array(*[F.lit(g) for g in GROUPS]))
    return grid.join(sums, ["file_id", "group_name"], "left").select(
        "as_of", "source", "group_name", F.lit(cfg.market_value_header).alias("metric"), value.alias("value"))


def compat_price_series(ingested: DataFrame, files: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The BTC reference price as first reported: null when blank, 0 only without a BTC row."""
    btc = ingested.where(F.col("ticker") == "BTC").groupBy("file_id").agg(
        F.min("row_no").alias("row_no"), F.min_by("reference_price", "row_no").alias("price"))
    return files.join(btc, "file_id", "left").select(
        "as_of", "source", F.lit("BTC").alias("group_name"), F.lit(cfg.price_header).alias("metric"),
        F.when(F.col("row_no").isNull(), 0.0).otherwise(F.col("price")).alias("value"))
