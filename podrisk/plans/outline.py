"""Outline-layout jobs: the older export layout where a blank cell repeats the line above.

Reads ``outline_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podrisk.config import DEFAULT
from podrisk.operators import outline as O
from podrisk.session import read_table


def _filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.fill_down_outline(read_table(spark, data_dir, "outline_lines"), DEFAULT)


def fill_down_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline lines with blanks filled from the line above in the same file."""
    return _filled(spark, data_dir)


def first_seen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first outline line of each pod and underlier per file."""
    return O.first_seen_rows(_filled(spark, data_dir))


def outline_bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outline file and pod, BTC, ETH, SOL, alts and overall Delta."""
    filled = _filled(spark, data_dir)
    return O.outline_bucket_totals(filled, O.first_seen_rows(filled), DEFAULT)


def order_report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pod's outline metrics in report order with its five totals placed."""
    filled = _filled(spark, data_dir)
    totals = O.outline_bucket_totals(filled, O.first_seen_rows(filled), DEFAULT)
    return O.order_report_metrics(filled, totals)
