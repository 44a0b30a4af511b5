"""The outline layout of the risk export.

In the outline layout a blank cell means "same as the line above", so a line's
pod and underlier depend on every earlier line of its file. The fill-down is
done in blocks of ``fill_block_rows`` line numbers:

1. per (file, block), the last non-null value of each column (a small table);
2. per block, the value carried in from earlier blocks (a window over that
   small table);
3. within each (file, block), a running ``last(ignorenulls)``, defaulting to
   the carried-in value.

No task ever holds more than one block of one file, so a file with a third of
all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.functions import ddmmyyyy_date, first_eight_digits

OUTLINE_COLUMNS = ("pod", "parent_1", "parent_2", "underlier", "delta")
BUCKETS = ("BTC", "ETH", "SOL", "ALTS", "TOTAL")


def fill_down(df: DataFrame, part: str, order: str, cols, block_rows: int) -> DataFrame:
    """Nulls in ``cols`` take the nearest non-null value above them within ``part``."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_rows)))
    last_in_block = blocked.groupBy(part, "_block").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols
    ])
    before = Window.partitionBy(part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_block.select(
        part, "_block", *[F.last(F.col(c), ignorenulls=True).over(before).alias(f"_in_{c}") for c in cols]
    )
    within = Window.partitionBy(part, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = blocked.join(carried, [part, "_block"], "left")
    return joined.select(
        *[c for c in df.columns if c not in cols],
        *[F.coalesce(F.last(F.col(c), ignorenulls=True).over(within), F.col(f"_in_{c}")).alias(c)
          for c in cols],
    ).select(*df.columns)


def fill_down_outline(outline: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Outline lines with blanks filled from the line above in the same file."""
    return fill_down(
        outline.select("export_path", "row_no", *OUTLINE_COLUMNS),
        "export_path", "row_no", OUTLINE_COLUMNS, cfg.fill_block_rows,
    )


def first_seen_rows(filled: DataFrame) -> DataFrame:
    """The first line of each file, pod and underlier; later strategies are dropped."""
    firsts = (
        filled.where(F.col("pod").isNotNull() & F.col("underlier").isNotNull())
        .groupBy("export_path", "pod", "underlier")
        .agg(F.min(F.struct("row_no", "parent_2", "delta")).alias("first"))
    )
    return firsts.select("export_path", "pod", "underlier", "first.row_no", "first.parent_2", "first.delta")


def outline_bucket_totals(filled: DataFrame, firsts: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per file and pod: BTC, ETH, SOL, ALTS and TOTAL Delta of the first-seen positions."""
    u = F.col("underlier")
    bucket = F.when(u.isin(*cfg.majors), u).otherwise(F.lit("ALTS"))
    sums = firsts.groupBy("export_path", "pod", bucket.alias("bucket")).agg(F.sum("delta").alias("delta"))
    totals = firsts.groupBy("export_path", "pod").agg(F.sum("delta").alias("delta")).select(
        "export_path", "pod", F.lit("TOTAL").alias("bucket"), "delta")
    values = sums.unionByName(totals)
    pods = filled.where(F.col("pod").isNotNull()).select("export_path", "pod").distinct()
    grid = pods.select("export_path", "pod", F.explode(F.array(*[F.lit(b) for b in BUCKETS])).alias("bucket"))
    as_of = ddmmyyyy_date(first_eight_digits(F.col("export_path")))
    return grid.join(values, ["export_path", "pod", "bucket"], "left").select(
        as_of.alias("as_of"), "export_path", "pod", "bucket",
        F.coalesce(F.col("delta"), F.lit(0.0)).alias("delta"),
    )


def order_report_metrics(filled: DataFrame, totals: DataFrame) -> DataFrame:
    """Each pod's outline metrics in report order, its five totals after its Crypto Core entry.

    Entries are the first line of each (pod, label), labelled '{pod} {underlier}
    Delta', or '{pod} {parent_1} {parent_2} Delta' for lines without an
    underlier, in file order. The totals follow the '{pod} Crypto Core Delta'
    entry, or come last when the pod has none.
    """
    label = F.when(
        F.col("underlier").isNotNull(), F.concat_ws(" ", "pod", "underlier", F.lit("Delta"))
    ).otherwise(F.concat_ws(" ", "pod", "parent_1", "parent_2", F.lit("Delta")))
    entries = (
        filled.where(F.col("pod").isNotNull()).withColumn("label", label)
        .groupBy("export_path", "pod", "label")
        .agg(F.min(F.struct("row_no", "delta")).alias("first"))
        .select("export_path", "pod", "label", F.col("first.row_no").alias("row_no"),
                F.col("first.delta").alias("value"))
    )
    anchors = entries.where(F.col("label") == F.concat_ws(" ", "pod", F.lit("Crypto Core Delta"))).select(
        "export_path", "pod", F.col("row_no").alias("anchor"))
    names = {"BTC": "Total BTC", "ETH": "Total ETH", "SOL": "Total SOL", "ALTS": "Total ALTS", "TOTAL": "Total"}
    total_label = F.concat_ws(" ", "pod", F.element_at(F.create_map(*[
        x for k, v in names.items() for x in (F.lit(k), F.lit(v))]), F.col("bucket")), F.lit("Delta"))
    total_rows = totals.select(
        "export_path", "pod", total_label.alias("label"),
        F.array_position(F.array(*[F.lit(b) for b in BUCKETS]), F.col("bucket")).alias("row_no"),
        F.col("delta").alias("value"), F.lit(1).alias("section"))
    entry_rows = entries.join(anchors, ["export_path", "pod"], "left").select(
        "export_path", "pod", "label", "row_no", "value",
        F.when(F.col("anchor").isNull() | (F.col("row_no") <= F.col("anchor")), F.lit(0))
        .otherwise(F.lit(2)).alias("section"))
    rows = entry_rows.unionByName(total_rows)
    by_pod = Window.partitionBy("export_path", "pod").orderBy("section", "row_no")
    return rows.select(
        "export_path", "pod", F.row_number().over(by_pod).cast("long").alias("ordinal"), "label", "value"
    )
