"""Streaming refresh of role memberships and observed grants.

Late arrivals are part of the data: a re-fetch can reach the stream after a newer fetch
of the same key.  Both jobs keep, per key, the newest fetch seen so far, so a late,
older fetch never changes the result, and the final result does not depend on how
arrivals were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from access_ledger.operators.reshape import document_member_sets
from access_ledger.plans.outputs import run_folder
from access_ledger.streaming.runner import log_batches, read_stream, table_version

GRANT_KEY = ("scope", "warehouse_id", "database_id", "role_id")


def membership_stream(role_docs_stream: DataFrame) -> DataFrame:
    """Per role id, the newest document so far: a streaming ``max_by`` on ``(fetched_at, pos)``.

    The aggregation keeps one row of state per role in the state store and combines
    partial results map-side, so a hot role does not gather its fetches in one task.
    """
    return role_docs_stream.groupBy("role_id").agg(
        F.max_by(F.struct("name", "members", "fetched_at", "pos"), F.struct("fetched_at", "pos")).alias("doc")
    )


def stream_membership_refresh(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each role's current admin and plain member sets, maintained from streamed role documents."""
    folder = run_folder(spark, "stream_membership_refresh", root, table_version(spark, root, "role_docs"))
    log = log_batches(membership_stream(read_stream(spark, root, "role_docs", max_files_per_trigger)), folder, "update")
    rows = spark.read.parquet(log)
    latest = rows.groupBy("role_id").agg(F.max_by("doc", "batch_id").alias("doc")).select("role_id", "doc.*")
    return document_member_sets(latest).select("role_id", F.col("name").alias("role_name"), "admin_members", "members")


def grant_stream(grant_listing_stream: DataFrame) -> DataFrame:
    """The latest fetch in which each key had each ``(privilege, with_grant)``, with its greatest role name.

    A streaming aggregation kept in the state store: one row per label of a key, however
    often the key is fetched again.
    """
    rows = grant_listing_stream.select(
        "scope", "warehouse_id", "database_id", F.col("role.id").alias("role_id"), F.col("role.name").alias("role_name"),
        "privilege", F.col("withGrant").alias("with_grant"), "fetched_at",
    )
    last = F.max(F.struct("fetched_at", "role_name"))
    return rows.groupBy(*GRANT_KEY, "privilege", "with_grant").agg(last.alias("last")).select(*GRANT_KEY, "privilege", "with_grant", "last.*")


def stream_grant_refresh(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each grant key's current observed grants, maintained from the streamed export.

    The result keeps, per key, only the rows of its newest fetch, so a late, older fetch
    never changes it, and ``max`` of the role name is the same whatever the batching.
    """
    folder = run_folder(spark, "stream_grant_refresh", root, table_version(spark, root, "grant_listing"))
    log = log_batches(grant_stream(read_stream(spark, root, "grant_listing", max_files_per_trigger)), folder, "update")
    rows = spark.read.parquet(log)
    w = Window.partitionBy(*GRANT_KEY)
    latest = rows.withColumn("__last", F.max("fetched_at").over(w)).filter(F.col("fetched_at") == F.col("__last"))
    return latest.groupBy(*GRANT_KEY, "privilege", "with_grant").agg(
        F.max("role_name").alias("role_name"), F.max("fetched_at").alias("fetched_at")
    ).select(*GRANT_KEY, "role_name", "privilege", "with_grant", "fetched_at")
