"""Running a streaming query to completion with a restart-safe, append-only result log.

Each micro-batch's output is appended to ``log/batch_id=<n>``; nothing is ever deleted.
Spark records a batch in the checkpoint only after the sink returns, so a batch
interrupted by a lost executor or a stopped job is replayed with the same id and the
same input: nothing is lost, and a replay can only add identical rows again.  Every
reader of a log is insensitive to such repeats (it keeps, per key, the newest value).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from access_ledger.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream export ``name`` under ``root`` in arrival (file) order.

    A one-file table is picked out of ``root`` with a name filter; a table stored as a
    folder of part files is streamed from that folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)


def table_version(spark: SparkSession, root: str, name: str) -> str:
    """What changes when a one-file export is replaced under the same name; empty for a folder, whose new files are streamed."""
    status = _status(spark, table_path(root, name))
    return "" if status is None or status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def _is_directory(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and bool(status.isDirectory())


def _status(spark: SparkSession, path: str):
    """The file's or folder's status in the file system that holds it (local or object store), or None."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def log_batches(stream: DataFrame, folder: str, output_mode: str = "update",
                handle: Callable[[DataFrame, int, str], None] | None = None) -> str:
    """Run ``stream`` over everything available, logging each micro-batch; return the log path.

    By default each batch is appended as it is.  ``handle(batch, batch_id, log)`` replaces
    that step, for jobs that log a derived table and write side tables; it must append
    per batch id as well.
    """
    log = os.path.join(folder, "log")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if handle is None:
            batch.write.mode("append").parquet(os.path.join(log, f"batch_id={batch_id}"))
        else:
            handle(batch, batch_id, log)

    query = (
        stream.writeStream.outputMode(output_mode).foreachBatch(sink)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return log
