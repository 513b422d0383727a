"""Run the clean-and-load pipeline on every new batch of feed files.

Change feeds arrive as files.  ``start_feed_loader`` watches a landing folder
with Structured Streaming and, for each micro-batch, runs exactly the batch
pipeline (:func:`listory.plans.loading.clean_and_load`) against the latest
warehouse version, writing the result as a new version folder
``<warehouse_base>/v<epoch>``, with the current snapshot that searches read.  The stream's checkpoint records which files
were processed, so a restarted query continues with the next batch; a batch
that is re-run after a failure rewrites its own version folder.

A version folder is complete once its ``_COMPLETE`` marker table exists;
readers and the next batch always take the highest complete version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from listory.operators.snapshot import write_current_snapshot
from listory.plans.loading import clean_and_load
from listory.schemas import FEED_COLUMNS
from listory.sources.warehouse import SNAPSHOT_TABLE, read_or_create, table_path, write_warehouse

MARKER = "_COMPLETE"


def feed_schema() -> str:
    return ", ".join(f"{c} string" for c in FEED_COLUMNS)


def _versions(spark: SparkSession, base: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
        if name.startswith("v") and name[1:].isdigit() and fs.exists(marker):
            out.append(int(name[1:]))
    return sorted(out)


def latest_version(spark: SparkSession, base: str, before: int | None = None) -> str | None:
    """Folder of the newest complete warehouse version (optionally older than ``before``)."""
    versions = [v for v in _versions(spark, base) if before is None or v < before]
    return f"{base.rstrip('/')}/v{versions[-1]}" if versions else None


def load_micro_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, warehouse_base: str,
                     initial_root: str | None = None, load_ts=None) -> str:
    """Clean and load one micro-batch on top of the newest older version."""
    prev = latest_version(spark, warehouse_base, before=epoch_id) or initial_root
    wh = read_or_create(spark, prev) if prev else read_or_create(spark, f"{warehouse_base}/_empty")
    ts = load_ts or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    result = clean_and_load(wh, batch, ts)
    root = f"{warehouse_base.rstrip('/')}/v{epoch_id}"
    write_warehouse(result.warehouse, root, mode="overwrite")
    write_current_snapshot(result.snapshot, table_path(root, SNAPSHOT_TABLE), mode="overwrite")
    spark.range(1).write.mode("overwrite").parquet(f"{root}/{MARKER}")
    result.release()
    return root


def start_feed_loader(spark: SparkSession, landing_dir: str, warehouse_base: str,
                      checkpoint_location: str, initial_root: str | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      load_ts=None) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what is there and stops."""
    reader = spark.readStream.schema(feed_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    feed = reader.parquet(landing_dir)

    def _each(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        load_micro_batch(batch.sparkSession, batch, epoch_id, warehouse_base, initial_root, load_ts)

    writer = feed.writeStream.foreachBatch(_each).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
