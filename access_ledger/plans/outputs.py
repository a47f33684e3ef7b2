"""Writing job outputs as complete versions that are never overwritten.

Each run of a batch job writes a new version folder under the job's folder; nothing an
earlier run wrote is removed or replaced.  Spark's file commit protocol publishes a
table only when its whole write has succeeded, so a reader never sees half of a
snapshot, and a rerun after a stop writes the same rows into its own new version.
Streaming jobs keep one stable folder per job and input root, so they resume.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from access_ledger.session import job_folder

# Version of the output layout (tables, columns, stream checkpoints).  A change of layout
# gets a new folder, so a stream never resumes from a checkpoint it cannot read.
LAYOUT_VERSION = 5


def run_folder(spark: SparkSession, job: str, root: str, version: str = "") -> str:
    """The stable folder of ``job`` over the inputs under ``root`` (stream checkpoints and logs).

    ``version`` tells apart the contents that a table under ``root`` had at different times.
    """
    run_id = hashlib.sha1(f"{root.rstrip('/')} {version}".encode()).hexdigest()[:12]
    return job_folder(spark, job, f"v{LAYOUT_VERSION}-{run_id}")


def version_folder(spark: SparkSession, job: str, root: str) -> str:
    """A new folder for this run's outputs, ordered by time under the job's stable folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(run_folder(spark, job, root), "versions", f"{stamp}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, folder: str, name: str, partition_by=None, fmt: str = "parquet") -> str:
    """Write ``df`` as the complete table ``name`` under ``folder`` (which must be new).

    ``fmt`` is ``parquet`` for tables or ``json`` for request payloads (one record per
    line: the key, the phase, the count and the payload text).
    """
    path = os.path.join(folder, name)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def complete_table(spark: SparkSession, folder: str) -> str | None:
    """A table that some run has written to the end under ``folder``, or None; unfinished ones are passed over."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return min((f.getPath().getParent().toString() for f in found), default=None)
