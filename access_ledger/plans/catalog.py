"""Catalog-wide jobs: one audit, one drift report and one scheduled reconcile for the organization."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_ledger.functions.columns import join_ids
from access_ledger.operators import adoption, locations, reconcile, refresh, resolve, validate
from access_ledger.plans import grants as grant_jobs
from access_ledger.plans import memberships as member_jobs
from access_ledger.plans import roles as role_jobs
from access_ledger.plans.outputs import read_table, version_folder, write_table
from access_ledger.sources.tables import Catalog

FINDING_COLUMNS = ("check", "kind", "address", "attribute", "code", "value")


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_findings(cat: Catalog) -> DataFrame:
    """Every validator's findings in one table: ``check, kind, address, attribute, code, value``."""
    s = F.lit(None).cast("string")
    privileges = validate.validate_privileges(cat.grant_sets).select(
        F.lit("privileges").alias("check"), F.lit("database_grants").alias("kind"), "address",
        F.concat("attribute", F.lit("["), F.col("position").cast("string"), F.lit("]")).alias("attribute"), "code", "value",
    )
    required = validate.validate_required(cat.resource_snapshots, cat.grant_sets, cat.membership_sets).select(
        F.lit("required").alias("check"), "kind", "address", "attribute", F.lit("missing").alias("code"), s.alias("value")
    )
    overlap = validate.validate_member_overlap(cat.membership_sets).select(
        F.lit("overlap").alias("check"), F.lit("membership").alias("kind"), "address", F.lit("admin_members").alias("attribute"),
        F.lit("admin_member_overlap").alias("code"), F.col("email").alias("value"),
    )
    unknown = resolve.resolve_members(cat.membership_sets, cat.org_members).filter(F.col("status") == "unknown_email").select(
        F.lit("unknown_email").alias("check"), F.lit("membership").alias("kind"), "address",
        F.when(F.col("with_admin"), F.lit("admin_members")).otherwise(F.lit("members")).alias("attribute"),
        F.lit("unknown_email").alias("code"), F.col("email").alias("value"),
    )
    duplicates = validate.duplicate_addresses(cat.grant_sets, cat.membership_sets, cat.resource_snapshots).select(
        F.lit("duplicate_address").alias("check"), "kind", "address", F.col("source").alias("attribute"),
        F.lit("conflicting_rows").alias("code"), F.col("rows").cast("string").alias("value"),
    )
    unparsable = validate.quarantine_resource_rows(cat.resource_snapshots).select(
        F.lit("unparsable").alias("check"), "kind", "address", F.lit("attributes").alias("attribute"),
        F.col("reason").alias("code"), F.col("attributes").alias("value"),
    )
    dangling = validate.dangling_references(
        cat.warehouse_listing, cat.storage_profiles, cat.namespace_listing, cat.grant_listing, cat.role_docs
    ).select(
        F.lit("dangling_reference").alias("check"), F.col("ref_kind").alias("kind"), F.col("ref_id").alias("address"),
        F.col("source").alias("attribute"), F.lit("not_listed").alias("code"), F.col("rows").cast("string").alias("value"),
    )
    return _union([privileges, required, overlap, unknown, duplicates, unparsable, dangling]).select(*FINDING_COLUMNS)


def audit_catalog_access(spark: SparkSession, root: str) -> DataFrame:
    """One violations table for the whole catalog, written and returned."""
    folder = version_folder(spark, "audit_catalog_access", root)
    path = write_table(audit_findings(Catalog(spark, root)), folder, "violations", partition_by=["check"])
    return read_table(spark, path).select(*FINDING_COLUMNS)


def drift_report(cat: Catalog, parsed: DataFrame | None = None) -> DataFrame:
    """Every kind's refresh in one shape: ``kind, address, status, refreshed`` (overlaid values as JSON)."""
    def shape(df: DataFrame, kind: str) -> DataFrame:
        values = [c for c in df.columns if c not in ("address", "status")]
        return df.select(F.lit(kind).alias("kind"), "address", "status", F.to_json(F.struct(*values)).alias("refreshed"))

    rs = cat.resource_snapshots
    if parsed is None:
        parsed = refresh.parse_resources(rs)
    return _union([
        shape(refresh.refresh_storage_profiles(rs, cat.storage_profiles, parsed), "storage_profile"),
        shape(refresh.refresh_warehouses(rs, cat.warehouse_listing, parsed), "warehouse"),
        shape(refresh.refresh_databases(rs, cat.namespace_listing, parsed), "database"),
        shape(refresh.refresh_roles(rs, cat.role_docs, parsed), "role"),
        shape(validate.check_role_edges(rs, cat.role_docs).withColumn(
            "status", F.when(F.col("status") == "ok", F.lit("unchanged")).otherwise(F.lit("error"))
        ), "role_relationship"),
        shape(refresh.refresh_service_accounts(rs, parsed), "service_account"),
        shape(refresh.refresh_role_mappings(rs, parsed), "role_mapping"),
        shape(refresh.refresh_memberships(cat.membership_sets, cat.role_docs), "membership"),
        shape(refresh.refresh_grant_sets(cat.grant_sets, cat.grant_listing), "grants"),
    ])


def detect_resource_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded resource refreshed against the listings, labelled unchanged, drifted, dropped or error.

    A record that can't be refreshed, because its attributes don't parse or it still names
    its role and database instead of their ids, is an error without values.
    """
    folder = version_folder(spark, "detect_resource_drift", root)
    cat = Catalog(spark, root)
    parsed = refresh.parse_resources(cat.resource_snapshots).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        path = write_table(drift_report(cat, parsed), folder, "drift", partition_by=["kind"])
    finally:
        parsed.unpersist()
    report = read_table(spark, path).select("kind", "address", "status", "refreshed")
    recorded = cat.resource_snapshots.filter("snapshot = 'state'").select("kind", "address").unionByName(
        cat.grant_sets.filter("snapshot = 'state'").select(F.lit("grants").alias("kind"), "address")
    ).distinct()
    unread = recorded.join(report, ["kind", "address"], "left_anti").select(
        "kind", "address", F.lit("error").alias("status"), F.lit(None).cast("string").alias("refreshed")
    )
    return report.unionByName(read_table(spark, write_table(unread, folder, "unread")))


CHANGE_COLUMNS = ("area", "key", "item", "flag", "action", "phase")


def reconcile_whole_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled run for the organization: resource plan, then grants, memberships and edges.

    Writes, under one run folder: the resource plan and next resource snapshot, everything
    that the grant, membership and edge reconciles write on their own (changes, payloads,
    violations, next states), and every finding of the audit.  Returns all changes in one
    shape: ``area, key, item, flag, action, phase``.
    """
    cat = Catalog(spark, root)
    folder = version_folder(spark, "reconcile_whole_catalog", root)
    plan = read_table(spark, write_table(reconcile.plan_resource_changes(cat.resource_snapshots), folder, "resource_plan"))
    write_table(reconcile.apply_resource_changes(cat.resource_snapshots), folder, "resource_next_state")
    db = grant_jobs.reconcile_database_grants(spark, root, f"{folder}/database_grants")
    wh = grant_jobs.reconcile_warehouse_grants(spark, root, f"{folder}/warehouse_grants")
    members = member_jobs.reconcile_role_memberships(spark, root, f"{folder}/memberships")
    edges = role_jobs.reconcile_role_edges(spark, root, f"{folder}/role_edges")
    write_table(audit_findings(cat), folder, "violations", partition_by=["check"])

    phase_of = {"create": 2, "update": 2, "replace": 2, "delete": 1}
    phase = F.lit(None).cast("int")
    for action, p in phase_of.items():
        phase = F.when(F.col("action") == action, F.lit(p)).otherwise(phase)
    b = F.lit(None).cast("boolean")
    return _union([
        plan.filter(~F.col("action").isin("noop")).select(
            F.lit("resource").alias("area"), join_ids("kind", "address").alias("key"), F.array_join("changed", ",").alias("item"),
            b.alias("flag"), "action", phase.cast("int").alias("phase"),
        ),
        db.select(F.lit("database_grants").alias("area"), join_ids("warehouse_id", "database_id", "role_id").alias("key"),
                  F.col("privilege").alias("item"), F.col("with_grant").alias("flag"), "action", "phase"),
        wh.select(F.lit("warehouse_grants").alias("area"), join_ids("warehouse_id", "role_id").alias("key"),
                  F.col("privilege").alias("item"), F.col("with_grant").alias("flag"), "action", "phase"),
        members.select(F.lit("membership").alias("area"), F.col("role_name").alias("key"), F.col("member_id").alias("item"),
                       F.col("with_admin").alias("flag"), "action", "phase"),
        edges.select(F.lit("role_edges").alias("area"), F.col("parent_role_name").alias("key"), F.col("child_role_name").alias("item"),
                     b.alias("flag"), "action", "phase"),
    ]).select(*CHANGE_COLUMNS)


def _held_and_managed(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    held = adoption.held_objects(
        cat.warehouse_listing, cat.storage_profiles, cat.namespace_listing, cat.role_docs, cat.grant_listing, cat.resource_snapshots
    )
    return held, adoption.managed_identities(cat.resource_snapshots, cat.membership_sets, cat.grant_sets, cat.role_docs, cat.namespace_listing)


def plan_catalog_imports(spark: SparkSession, root: str) -> DataFrame:
    """Everything the service holds that no recorded resource manages, with the id to import it by."""
    return adoption.plan_catalog_imports(*_held_and_managed(Catalog(spark, root)))


def declare_existing_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The declarations to write before importing what nothing manages yet, so that the next plan changes nothing.

    Import ids that stand for objects with different declarations have none; they are also
    written as violations, since someone must decide which object is meant.
    """
    folder = version_folder(spark, "declare_existing_catalog", root)
    declared = adoption.declare_existing_catalog(*_held_and_managed(Catalog(spark, root)))
    declared = read_table(spark, write_table(declared, folder, "declarations"))
    ambiguous = declared.filter("declaration IS NULL").select("kind", "import_id", F.lit("different_declarations").alias("code"))
    write_table(ambiguous, folder, "violations")
    return declared


def audit_database_locations(spark: SparkSession, root: str) -> DataFrame:
    """Databases whose files lie outside their warehouse's bucket or inside another database's location.

    Databases taken over from another catalog are checked together with the listed ones.
    """
    cat = Catalog(spark, root)
    found = locations.database_locations(cat.namespace_listing.unionByName(cat.migrated_namespaces))
    folder = version_folder(spark, "audit_database_locations", root)
    databases = read_table(spark, write_table(found, folder, "locations"))
    return locations.location_findings(databases, locations.warehouse_buckets(cat.warehouse_listing, cat.storage_profiles))
