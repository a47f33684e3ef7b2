import os
import tempfile

from pyspark.sql import functions as F

from access_ledger.operators import exports, reshape
from access_ledger.sources.tables import read_table
from access_ledger.streaming import ingest, refresh
from access_ledger.sources import listing_pages as pages
from tests.compare import rows_of


def split_copy(spark, data_dir, name, parts=3):
    """Copy one export into a fresh root as several files, newest rows first, so fetches arrive late."""
    src = read_table(spark, os.path.join(data_dir, "sf0.001"), name)
    root = tempfile.mkdtemp(prefix="run-stream-")
    order = F.col("fetched_at").desc() if "fetched_at" in src.columns else F.col(src.columns[0])
    src.orderBy(order).coalesce(1).withColumn("__part", F.floor(F.rand(7) * parts)).repartition(parts, "__part").drop("__part").write.parquet(
        os.path.join(root, f"{name}.parquet")
    )
    return root, src


def test_grant_stream_equals_batch_whatever_the_batching(spark, data_dir):
    root, src = split_copy(spark, data_dir, "grant_listing")
    want = rows_of(exports.current_grants(src))
    assert rows_of(refresh.stream_grant_refresh(spark, root, max_files_per_trigger=1)) == want
    assert rows_of(refresh.stream_grant_refresh(spark, root)) == want


def test_membership_stream_equals_batch(spark, data_dir):
    root, src = split_copy(spark, data_dir, "role_docs")
    docs = reshape.document_member_sets(exports.latest_role_docs(src, by="role_id"))
    want = rows_of(docs.select("role_id", F.col("name").alias("role_name"), "admin_members", "members"))
    assert rows_of(refresh.stream_membership_refresh(spark, root, max_files_per_trigger=1)) == want


def test_listing_ingest_stream_equals_batch_and_reruns_are_idempotent(spark, data_dir):
    root, src = split_copy(spark, data_dir, "listing_pages")
    want = rows_of(pages.ingest_listing_pages(src))
    first = rows_of(ingest.stream_listing_ingest(spark, root, max_files_per_trigger=1))
    again = rows_of(ingest.stream_listing_ingest(spark, root, max_files_per_trigger=1))
    assert first == want and again == want
    classified = pages.classify_pages(pages.latest_pages(src))
    for endpoint in pages.ENDPOINT_SHAPES:
        typed = ingest.ingested_rows(spark, root, endpoint)
        assert rows_of(typed.select("page_id", "position")) == rows_of(pages.typed_rows(classified, endpoint).select("page_id", "position"))
