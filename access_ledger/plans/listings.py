"""Jobs over the raw listing responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from access_ledger.plans.outputs import read_table, version_folder, write_table
from access_ledger.sources import listing_pages as pages
from access_ledger.sources.tables import Catalog


def ingest_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing responses typed per endpoint, failed and unparsable pages quarantined.

    Writes one typed table per endpoint (with ``page_id`` and ``position``) and a
    quarantine table; returns one outcome row per distinct page.  A rerun writes the same
    rows into a new version folder.
    """
    classified = pages.classify_pages(pages.latest_pages(Catalog(spark, root).listing_pages))
    folder = version_folder(spark, "ingest_listing_pages", root)
    outcomes = read_table(spark, write_table(classified.select("page_id", "endpoint", "outcome", "items"), folder, "outcomes"))
    for endpoint in pages.ENDPOINT_SHAPES:
        write_table(pages.typed_rows(classified, endpoint), folder, endpoint)
    write_table(pages.quarantined_pages(classified), folder, "quarantine")
    return outcomes


def expand_listing_grants(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each typed grant page."""
    return pages.expand_listing_grants(Catalog(spark, root).listing_pages)
