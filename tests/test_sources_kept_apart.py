"""Dates without measures, and saved output of several data folders in one session."""

import datetime
import shutil

from pyspark.sql import functions as F

from podrisk.plans import risk


def folder_with(spark, source, target, change):
    """A copy of a data folder in which ``change`` has been applied to ``risk_lines``."""
    lines = change(spark.read.parquet(f"{source}/risk_lines.parquet"))
    shutil.copytree(source, target, ignore=shutil.ignore_patterns("risk_lines*"))
    target.chmod(0o755)
    lines.write.parquet(f"{target}/risk_lines.parquet")
    return str(target)


def test_exact_path_leaves_out_dates_without_measures(spark, sf0001, tmp_path):
    day = "05062024"
    blank = F.col("export_path").contains(day)
    measures = ("delta", "gamma", "vega", "price")
    data_dir = folder_with(
        spark,
        sf0001,
        tmp_path / "blank",
        lambda lines: lines.withColumns({m: F.when(~blank, F.col(m)) for m in measures}),
    )
    dates = lambda path: {r.as_of for r in risk.select_exact_path(spark, path).collect()}
    assert dates(sf0001) - dates(data_dir) == {datetime.date(2024, 6, 5)}
