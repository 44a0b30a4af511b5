"""Writers: date-partitioned tables that a rerun replaces date by date, and the CSV series.

Partitioned writes use dynamic partition overwrite: a run replaces exactly the
``as_of`` partitions it produces and leaves every other date untouched, so a
rerun, a backfill or a restart after a failure converges to the same output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from podrisk.session import work_dir


def store_of(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job keeps its output for one data folder, apart from that of other folders."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/podrisk/{name}/{source}"


def write_by_date(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``as_of``, replacing only the dates it contains.

    Rows are rebalanced by date first, so a date gets few files however many
    tasks computed it, and a very large date is still split over tasks.
    """
    (df.hint("rebalance", "as_of").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").format(fmt).save(path))


SERIES_SCHEMA = "as_of date, source string, group_name string, metric string, value double"


def write_series_csv(series: DataFrame, path: str) -> bool:
    """Write the series as CSV with a header; write nothing at all when it is empty.

    Metric names hold newlines, so values are quoted and the reader must use
    ``multiLine``. Returns whether anything was written.
    """
    if series.isEmpty():
        return False
    (series.write.mode("overwrite").option("header", True).option("quoteAll", True)
     .option("escape", '"').csv(path))
    return True


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(SERIES_SCHEMA).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))
