"""Keeping daily snapshots current while export deliveries arrive.

Loaded export lines are read as a stream. Each micro-batch

1. lands its lines in a table partitioned by (as_of, batch_id), and lines of
   files without a valid date in a quarantine table partitioned by batch_id;
2. recomputes the snapshot of exactly the dates the batch touched, from every
   landed line of those dates (so a redelivery arriving days late replaces the
   earlier figures of its date, and a line loaded twice counts once);
3. overwrites those dates in the snapshot table.

Both writes replace whole partitions keyed by the batch or the date, so when a
batch is replayed after a failure it rewrites the same partitions: no loss and
no double counting. The stream's progress lives in a checkpoint under the
shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podrisk.config import DEFAULT, RiskConfig
from podrisk.functions import ddmmyyyy_date, first_eight_digits
from podrisk.plans.risk import risk_plan_from, snapshot_of
from podrisk.session import broadcast_if_small, read_table, write_and_read
from podrisk.sources import sinks
from podrisk.sources.landing import listed_files
from podrisk.sources.risk_exports import MAX_BROADCAST_FILES


SNAPSHOT_SCHEMA = "label string, value double, as_of date"


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                  desk_pods: DataFrame, cfg: RiskConfig = DEFAULT) -> None:
    """Land one micro-batch of loaded lines and recompute the snapshot of its dates."""
    # Dates are read from the paths of the files, once for each, and not from those of their lines.
    as_of = ddmmyyyy_date(first_eight_digits(F.col("export_path")))
    paths = write_and_read(batch.select("export_path").distinct().withColumn("as_of", as_of), "batch-dates")
    tagged = batch.join(broadcast_if_small(paths, MAX_BROADCAST_FILES), "export_path", "left").withColumn(
        "batch_id", F.lit(batch_id).cast("long"))
    bad = tagged.where(F.col("as_of").isNull()).drop("as_of")
    good = tagged.where(F.col("as_of").isNotNull())
    (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{root}/quarantine"))
    (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of", "batch_id").parquet(f"{root}/landed"))

    touched = paths.where(F.col("as_of").isNotNull()).select("as_of").distinct()
    if touched.isEmpty():
        return
    landed = spark.read.parquet(f"{root}/landed")
    lines = landed.join(broadcast_if_small(touched), "as_of", "left_semi").drop("as_of", "batch_id")
    snapshot = snapshot_of(risk_plan_from(lines, desk_pods, cfg))
    sinks.write_by_date(snapshot, f"{root}/snapshots")


FILES_SCHEMA = "state int, file_path string, modified timestamp, pods long"


def state_folder(spark: SparkSession, lines_path: str, desk_pods: DataFrame, root: str) -> str:
    """The folder under ``root`` with the state to go on with.

    A stream never reads a file twice. So when a file that was read has been
    replaced or removed since, or the pods have changed, the refresh begins anew in
    the next folder. Files that were only added go on in the same one.
    """
    now = listed_files(spark, lines_path).select(F.col("path").alias("file_path"), "modified")
    pods = desk_pods.select(F.bit_xor(F.xxhash64("pod", "kind"))).first()[0] or 0
    now = write_and_read(now.withColumn("pods", F.lit(pods).cast("long")), "stream-files")
    record = f"{root}/files"
    # An empty write makes the folder, so that reading works before the first run.
    spark.createDataFrame([], FILES_SCHEMA).write.mode("append").parquet(record)
    seen = spark.read.schema(FILES_SCHEMA).parquet(record)
    state = seen.agg(F.max("state")).first()[0] or 0
    seen = seen.where(F.col("state") == state).drop("state")
    if not seen.join(now, ["file_path", "modified", "pods"], "left_anti").isEmpty():
        state += 1
    now.select(F.lit(state).alias("state"), "file_path", "modified", "pods").write.mode("append").parquet(record)
    return f"{root}/{state}"


def snapshot_stream_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                            files_per_trigger: int | None = None, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Process every delivery available now, keep the date snapshots current, return them."""
    lines_path = os.path.join(data_dir, "risk_lines.parquet")
    desk_pods = read_table(spark, data_dir, "desk_pods")
    root = state_folder(spark, lines_path, desk_pods, root or sinks.store_of(spark, data_dir, "stream_refresh"))
    schema = spark.read.parquet(lines_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The source may be one file, but a plain path is taken as a folder. A pattern that
    # only this path fits works for both.
    source = lines_path[:-1] + "[" + lines_path[-1] + "]"
    stream = reader.parquet(source)
    query = (
        stream.writeStream
        .foreachBatch(lambda batch, batch_id: refresh_batch(spark, batch, batch_id, root, desk_pods, cfg))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # An empty write makes the folder, so that reading works before any snapshot exists.
    snapshots = f"{root}/snapshots"
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    empty.write.mode("append").partitionBy("as_of").parquet(snapshots)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshots).select("as_of", "label", "value")
