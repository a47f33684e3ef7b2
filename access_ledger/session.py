"""Session helpers: building a session and finding shared scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.accessledger.outputDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "access_ledger") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    ``spark.accessledger.outputDir`` wins, then ``spark.checkpoint.dir``.  A local
    session with neither gets a fresh temporary folder; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    for key in (OUTPUT_CONF, CHECKPOINT_CONF):
        value = spark.conf.get(key, None)
        if value:
            return value
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
    folder = tempfile.mkdtemp(prefix="access-ledger-")
    spark.conf.set(OUTPUT_CONF, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get(CHECKPOINT_CONF, None) or os.path.join(shared_root(spark), "checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read back, for jobs that go round by round.

    Like a checkpoint this ends the lineage.  Its size is then known too, where the estimate for
    a checkpoint is carried on and multiplied by the joins of every round.
    """
    path = os.path.join(ensure_checkpoint_dir(df.sparkSession), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's outputs under the shared root.

    With a ``run_id`` the folder is the same for every run (streams resume there, and
    batch jobs add new version folders inside it); without one each call gets a new folder.
    """
    run = run_id or uuid.uuid4().hex[:12]
    return os.path.join(shared_root(spark), "jobs", job, run)
