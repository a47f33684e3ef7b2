"""Whole-catalog jobs checked against their parts, brute force and laws, on the smallest tables."""

import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from access_ledger.jobs import JOBS
from access_ledger.operators import reconcile, refresh, validate
from access_ledger.plans import catalog
from access_ledger.sources.tables import Catalog
from tests.compare import rows_of


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_audit_is_the_union_of_every_validator(spark, root):
    cat = Catalog(spark, root)
    audit = Counter(r["check"] for r in JOBS["audit_catalog_access"](spark, root).collect())
    assert audit["privileges"] == validate.validate_privileges(cat.grant_sets).count()
    assert audit["required"] == validate.validate_required(cat.resource_snapshots, cat.grant_sets, cat.membership_sets).count()
    assert audit["unparsable"] == validate.quarantine_resource_rows(cat.resource_snapshots).count()
    assert audit["dangling_reference"] == validate.dangling_references(
        cat.warehouse_listing, cat.storage_profiles, cat.namespace_listing, cat.grant_listing, cat.role_docs
    ).count()


def test_drift_report_covers_every_recorded_resource(spark, root):
    cat = Catalog(spark, root)
    report = JOBS["detect_resource_drift"](spark, root)
    drift = Counter(r["kind"] for r in report.filter("refreshed IS NOT NULL").collect())
    for recorded in (cat.resource_snapshots, cat.grant_sets, cat.membership_sets):
        assert recorded.filter("snapshot = 'state'").join(report, "address", "left_anti").isEmpty()
    assert report.count() == report.select("kind", "address").distinct().count()
    assert drift["warehouse"] == refresh.refresh_warehouses(cat.resource_snapshots, cat.warehouse_listing).count()
    assert drift["membership"] == refresh.refresh_memberships(cat.membership_sets, cat.role_docs).count()
    assert drift["grants"] == refresh.refresh_grant_sets(cat.grant_sets, cat.grant_listing).count()


def test_upgrade_writes_every_recorded_resource(spark, root):
    cat = Catalog(spark, root)
    JOBS["upgrade_recorded_state"](spark, root)
    run = sorted(glob.glob(f"{spark.conf.get('spark.accessledger.outputDir')}/jobs/upgrade_recorded_state/*/versions/*"))[-1]
    for name in ("grant_sets", "resource_snapshots"):
        written, recorded = spark.read.parquet(f"{run}/{name}"), getattr(cat, name).filter("snapshot = 'state'")
        assert written.columns == recorded.columns and recorded.join(written, "address", "left_anti").isEmpty()
        assert written.filter("schema_version = 1").join(recorded.filter("schema_version = 0"), "address", "left_semi").count() or name != "grant_sets"


def test_applying_the_plan_leaves_nothing_to_do(spark, root):
    cat = Catalog(spark, root)
    nxt = reconcile.apply_resource_changes(cat.resource_snapshots)
    desired = cat.resource_snapshots.filter(F.col("snapshot") == "desired")
    replay = nxt.select(F.lit("state").alias("snapshot"), "kind", "address", F.lit(1).alias("schema_version"), "attributes").unionByName(desired)
    before = {(r["kind"], r["address"]): r["action"] for r in reconcile.plan_resource_changes(cat.resource_snapshots).collect()}
    after = {(r["kind"], r["address"]): r["action"] for r in reconcile.plan_resource_changes(replay).collect()}
    for key, action in before.items():
        if action in ("noop", "update", "create", "replace"):
            assert after[key] == "noop", (key, action, after[key])
        if action == "delete":
            assert key not in after


def test_rendering_over_real_requests(spark, root):
    policies = JOBS["render_access_policies"](spark, root).collect()
    configs = JOBS["render_compute_configs"](spark, root).collect()
    account = Catalog(spark, root).render_settings.filter("setting = 'trusted_account'").first()["value"]
    buckets = Catalog(spark, root).catalog_requests.filter("action = 'render' AND kind = 'access_policy' AND name IS NOT NULL")
    assert len(policies) == buckets.select("name").distinct().count()
    for p in policies:
        assert json.loads(p["read_write_policy"])["Statement"][0]["Resource"] == f"arn:aws:s3:::{p['id']}"
        assert json.loads(p["trust_policy"])["Statement"][0]["Principal"]["AWS"] == f"arn:aws:iam::{account}:root"
    for c in configs:
        assert (c["config"] is None) == (c["status"] != "ok")
        if c["config"]:
            props = json.loads(c["config"])[1]["Properties"]
            assert props["spark.sql.defaultCatalog"] == c["warehouse_name"]
    assert rows_of(JOBS["render_access_policies"](spark, root).select("id")) == rows_of(buckets.select(F.col("name").alias("id")).distinct())


def test_bounded_payloads_hold_every_entry_once(spark, root):
    bounded = JOBS["member_batches_bounded"](spark, root).collect()
    whole = {(r["role_name"], r["phase"]): json.loads(r["payload"]) for r in JOBS["member_batches"](spark, root).collect()}
    parts = {}
    for r in bounded:
        parts.setdefault((r["role_name"], r["phase"]), {})[r["batch"]] = entries = json.loads(r["payload"])
        assert 0 < len(entries) == r["count"] <= 10
    assert parts.keys() == whole.keys()
    for key, batches in parts.items():
        entries = [json.dumps(x) for _, b in sorted(batches.items()) for x in b]
        assert sorted(entries) == sorted(json.dumps(x) for x in whole[key])
        assert sorted(batches) == list(range(1, len(batches) + 1))
        assert len(batches) <= (1 if len(entries) <= 10 else 2 * -(-len(entries) // 10))


def test_grant_state_is_written_and_addressed(spark, root):
    folder = os.path.join(spark.conf.get("spark.accessledger.outputDir"), "jobs")
    for job in ("apply_grant_changes", "apply_membership_changes"):
        returned = JOBS[job](spark, root)
        written = spark.read.parquet(sorted(glob.glob(f"{folder}/{job}/*/versions/*/next_state"))[-1])
        assert rows_of(written.select(*returned.columns)) == rows_of(returned)
        assert written.filter("address IS NULL").count() == 0
