"""Continuous ingest of raw listing responses, typed per endpoint.

Each micro-batch is classified and appended three ways, all keyed by batch id: the
per-page outcomes (with the ordering fields of the deduplication rule), the typed rows
of each endpoint, and the quarantined pages.  Re-fetched pages can arrive in later
batches; readers keep, per page id, the version the rule picks (latest fetch, then the
larger body), so the result does not depend on how arrivals were batched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_ledger.plans.outputs import run_folder
from access_ledger.sources import listing_pages as pages
from access_ledger.streaming.runner import log_batches, read_stream, table_version


def _write_batch(folder: str):
    """Classify one micro-batch of raw pages and write its outcomes, typed rows and quarantine."""

    def write(batch: DataFrame, batch_id: int, log: str) -> None:
        classified = pages.classify_pages(pages.latest_pages(batch)).withColumn("version", F.xxhash64(*pages.PAGE_COLUMNS)).persist()
        try:
            outcomes = classified.select(
                "page_id", "endpoint", "outcome", "items", "fetched_at", F.length("body").alias("body_length"), "body", "version"
            )
            outcomes.write.mode("append").parquet(os.path.join(log, f"batch_id={batch_id}"))
            for endpoint in pages.ENDPOINT_SHAPES:
                pages.typed_rows(classified, endpoint, ("version",)).write.mode("append").parquet(
                    os.path.join(folder, "typed", endpoint, f"batch_id={batch_id}")
                )
            pages.quarantined_pages(classified).write.mode("append").parquet(
                os.path.join(folder, "quarantine", f"batch_id={batch_id}")
            )
        finally:
            classified.unpersist()

    return write


def stream_listing_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One outcome row per distinct page once everything available has arrived."""
    folder = run_folder(spark, "stream_listing_ingest", root, table_version(spark, root, "listing_pages"))
    stream = read_stream(spark, root, "listing_pages", max_files_per_trigger)
    log = log_batches(stream, folder, "append", handle=_write_batch(folder))
    return _latest(spark, log).select("page_id", "endpoint", "outcome", F.col("items").cast("bigint").alias("items"))


def _latest(spark: SparkSession, log: str) -> DataFrame:
    """The outcome of each page's latest version."""
    order = F.struct("fetched_at", "body_length", "body")
    picked = F.max_by(F.struct("endpoint", "outcome", "items", "version"), order).alias("p")
    return spark.read.parquet(log).groupBy("page_id").agg(picked).select("page_id", "p.*")


def ingested_rows(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    """Typed rows of one endpoint that the stream has ingested so far: each page's latest version, each position once.

    Rows that a replayed batch appended again don't count twice.
    """
    folder = run_folder(spark, "stream_listing_ingest", root, table_version(spark, root, "listing_pages"))
    rows = spark.read.parquet(os.path.join(folder, "typed", endpoint)).drop("batch_id")
    latest = _latest(spark, os.path.join(folder, "log")).select("page_id", "version")
    return rows.join(latest, ["page_id", "version"], "left_semi").drop("version").dropDuplicates(["page_id", "position"])
