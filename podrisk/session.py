"""Session-level helpers: table access, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Runtime re-planning: AQE turns a shuffle join into a broadcast join only when
# the measured size of a side is under the threshold, splits skewed partitions
# of sort-merge joins, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}

# Configuration tables (pods, report layout, caller groups) are broadcast only
# while they stay under this many rows; beyond it the join is left to AQE.
SMALL_TABLE_ROWS = 100_000


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def date_table(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Chosen dates as a table with the column ``as_of``."""
    return spark.createDataFrame([(d,) for d in dates], "as_of date").distinct()


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked, so the join falls back to a shuffle join that AQE may still
    convert once it has measured the real size.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    It is the cluster's ``spark.checkpoint.dir``, or the folder already set with
    ``SparkContext.setCheckpointDir``. A session that runs on one machine may have
    neither and gets a fresh local folder. Elsewhere executors could not read
    each other's files there, so a missing setting is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the driver and all executors share"
            )
        configured = tempfile.mkdtemp(prefix="podrisk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage.

    Used for per-date aggregates that many outputs of one job read (totals,
    prices, series). The rows are written to the shared checkpoint folder, so
    they survive the loss of an executor, and every later use reads them
    instead of re-running the scan and shuffles that produced them.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder of the work folder and read it back.

    Like :func:`materialize` it computes ``df`` once and survives executor
    loss, and unlike a checkpoint the result carries no constraints of the plan
    that produced it: the optimizer sees a plain table with real file sizes.
    Used where an inferred filter would otherwise be pushed into a large scan.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

