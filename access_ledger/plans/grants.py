"""Grant jobs: diffs, refresh, upgrade, teardown, payloads and full reconciles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_ledger.operators import batches, exports, next_state, reconcile, reshape, resolve, validate
from access_ledger.operators.refresh import refresh_grant_sets as _refresh_grant_sets
from access_ledger.plans.outputs import read_table, version_folder, write_table
from access_ledger.sources.tables import Catalog


def diff_database_grants(spark: SparkSession, root: str) -> DataFrame:
    """Revokes then grants between recorded and declared database grant sets."""
    return reconcile.diff_database_grants(Catalog(spark, root).grant_sets)


def diff_warehouse_grants(spark: SparkSession, root: str) -> DataFrame:
    """Revokes then grants between recorded and declared warehouse grant sets."""
    return reconcile.diff_warehouse_grants(Catalog(spark, root).grant_sets)


def expand_grants(spark: SparkSession, root: str) -> DataFrame:
    """Every grant resource's two privilege sets as flagged rows."""
    return reshape.expand_grants(Catalog(spark, root).grant_sets)


def collapse_grants(spark: SparkSession, root: str) -> DataFrame:
    """Each exported grant key's current grants as a plain and a with-grant set."""
    return reshape.collapse_grants(exports.current_grants(Catalog(spark, root).grant_listing))


def list_role_grants(spark: SparkSession, root: str) -> DataFrame:
    """Exported grants of each (warehouse, database name, role name) named by version-0 records."""
    cat = Catalog(spark, root)
    requests = cat.grant_sets.filter(F.col("schema_version") == 0).select("warehouse_id", "database_name", "role_name")
    return reshape.list_role_grants(requests, cat.grant_listing, cat.namespace_listing)


def derive_ids(spark: SparkSession, root: str) -> DataFrame:
    """Composite grant ids, credential keys and role-mapping names."""
    cat = Catalog(spark, root)
    return reshape.derive_ids(cat.grant_sets, cat.resource_snapshots)


def validate_privileges(spark: SparkSession, root: str) -> DataFrame:
    """Null and disallowed labels in declared database grant sets."""
    return validate.validate_privileges(Catalog(spark, root).grant_sets)


def refresh_grant_sets(spark: SparkSession, root: str) -> DataFrame:
    """Recorded grant resources refreshed from the export, with drift flagged."""
    cat = Catalog(spark, root)
    return _refresh_grant_sets(cat.grant_sets, cat.grant_listing)


def upgrade_grants(spark: SparkSession, root: str) -> DataFrame:
    """Version-0 recorded database grants with names replaced by ids."""
    cat = Catalog(spark, root)
    return resolve.upgrade_grants(cat.grant_sets, cat.role_docs, cat.namespace_listing)


def teardown_deleted_grants(spark: SparkSession, root: str) -> DataFrame:
    """Revokes of every recorded privilege of grant resources no longer declared."""
    return reconcile.teardown_deleted_grants(Catalog(spark, root).grant_sets)


def unmanaged_grants_report(spark: SparkSession, root: str) -> DataFrame:
    """Current exported grants on keys that no grant resource manages."""
    cat = Catalog(spark, root)
    return reconcile.unmanaged_grants(cat.grant_listing, cat.grant_sets)


def grants_without_role_document(spark: SparkSession, root: str) -> DataFrame:
    """Exported grant rows whose role has no fetched document."""
    cat = Catalog(spark, root)
    return reconcile.grants_without_role_document(cat.grant_listing, cat.role_docs)


def grants_on_listed_databases(spark: SparkSession, root: str) -> DataFrame:
    """Exported database grant rows whose database is listed in its warehouse."""
    cat = Catalog(spark, root)
    return reconcile.grants_on_listed_databases(cat.grant_listing, cat.namespace_listing)


def grant_batches(spark: SparkSession, root: str) -> DataFrame:
    """Request payloads of the database grant diff, one per key and phase.

    The payloads are also written partitioned by phase, so revokes can be sent before grants.
    """
    payloads = batches.grant_batches(reconcile.diff_database_grants(Catalog(spark, root).grant_sets))
    folder = version_folder(spark, "grant_batches", root)
    path = write_table(payloads, folder, "payloads", partition_by=["phase"], fmt="json")
    schema = "warehouse_id string, database_id string, role_id string, count bigint, payload string, phase int"
    return read_table(spark, path, "json", schema).select("warehouse_id", "database_id", "role_id", "phase", "count", "payload")


def plan_grant_changes(spark: SparkSession, root: str) -> DataFrame:
    """Create, delete, replace, update or noop for each grant and membership resource."""
    cat = Catalog(spark, root)
    return reconcile.plan_grant_changes(cat.grant_sets, cat.membership_sets)


def database_grant_sides(cat: Catalog, upgrade: bool):
    """The two sides of a database grant reconcile, and the upgrade failures.

    Recorded keys come from version-1 records and, with ``upgrade``, from version-0
    records whose role and database names resolve to ids; those that do not resolve are
    returned as violations (``None`` without ``upgrade``).
    """
    gs = cat.grant_sets.filter(F.col("scope") == "database")
    key = list(reconcile.DATABASE_GRANT_KEY)
    state_keys = gs.filter((F.col("snapshot") == "state") & (F.col("schema_version") == 1)).select("address", *key)
    failures = None
    if upgrade:
        v0 = gs.filter((F.col("snapshot") == "state") & (F.col("schema_version") == 0))
        up = reconcile.upgrade_state_keys(v0, cat.role_docs, cat.namespace_listing)
        state_keys = state_keys.unionByName(up.filter(F.col("role_id").isNotNull() & F.col("database_id").isNotNull()).select("address", *key))
        failures = up.filter(F.col("role_id").isNull() | F.col("database_id").isNull()).select(
            F.lit("database_grants").alias("kind"), "address",
            F.when(F.col("role_id").isNull(), F.lit("role_name")).otherwise(F.lit("database_name")).alias("attribute"),
            F.when(F.col("role_id").isNull(), F.lit("role_missing")).otherwise(F.lit("database_missing")).alias("code"),
            F.when(F.col("role_id").isNull(), F.col("role_name")).otherwise(F.col("database_name")).alias("value"),
        )
    sides = reconcile.grant_sides(gs, cat.grant_listing, "database", key, reconcile.DATABASE_PRIVILEGES, state_keys)
    return sides, failures


def apply_grant_changes(spark: SparkSession, root: str) -> DataFrame:
    """The next recorded database grant state after the reconcile changes, as one snapshot."""
    (current, declared, invalid, desired_keys), _ = database_grant_sides(Catalog(spark, root), upgrade=False)
    nxt = reconcile.next_grant_state(current, declared, invalid, desired_keys, reconcile.DATABASE_GRANT_KEY)
    return read_table(spark, write_table(nxt, version_folder(spark, "apply_grant_changes", root), "next_state"))


def shared_grant_keys(spark: SparkSession, root: str) -> DataFrame:
    """Grant keys that several addresses manage, and the privileges on which their declarations differ."""
    return reconcile.shared_grant_keys(Catalog(spark, root).grant_sets)


def reconcile_database_grants(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring every managed database grant key from its current grants to its declared sets.

    Upgrades version-0 records, validates declared labels, refreshes the managed keys from
    the export (unmanaged keys are never touched) and diffs.  Writes the changes, the
    violations, one payload per key and phase, and the next recorded state in the columns
    of ``grant_sets``; returns the changes.
    All tables go under ``folder``, a new version by default.
    """
    cat = Catalog(spark, root)
    (current, declared, invalid, _), failures = database_grant_sides(cat, upgrade=True)
    current = current.persist(StorageLevel.MEMORY_AND_DISK)  # for the changes and for the next state
    key = reconcile.DATABASE_GRANT_KEY
    folder = folder or version_folder(spark, "reconcile_database_grants", root)
    try:
        changes = read_table(spark, write_table(reconcile.grant_changes(current, declared, invalid, key), folder, "changes"))
        bad = validate.validate_privileges(cat.grant_sets).select(
            F.lit("database_grants").alias("kind"), "address", "attribute", "code", "value"
        )
        write_table(bad.unionByName(failures), folder, "violations")
        write_table(batches.grant_batches(changes), folder, "payloads", partition_by=["phase"], fmt="json")
        recorded = cat.grant_sets.filter(F.col("scope") == "database")
        write_table(next_state.next_grant_sets(recorded, cat.grant_listing, cat.role_docs, cat.namespace_listing, current), folder, "next_state")
    finally:
        current.unpersist()
    return changes


def reconcile_warehouse_grants(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring every managed warehouse grant key from its current grants to its declared sets.

    Writes the changes, one payload per key and phase, and the next recorded state in the
    columns of ``grant_sets``; returns the changes.
    All tables go under ``folder``, a new version by default.
    """
    cat = Catalog(spark, root)
    key = list(reconcile.WAREHOUSE_GRANT_KEY)
    current, declared, invalid, _ = reconcile.grant_sides(cat.grant_sets, cat.grant_listing, "warehouse", key)
    current = current.persist(StorageLevel.MEMORY_AND_DISK)  # for the changes and for the next state
    folder = folder or version_folder(spark, "reconcile_warehouse_grants", root)
    try:
        changes = read_table(spark, write_table(reconcile.grant_changes(current, declared, invalid, key), folder, "changes"))
        payloads = batches.grant_batches(changes.withColumn("database_id", F.lit(None).cast("string")))
        write_table(payloads.drop("database_id"), folder, "payloads", partition_by=["phase"], fmt="json")
        recorded = cat.grant_sets.filter(F.col("scope") == "warehouse")
        write_table(next_state.next_grant_sets(recorded, cat.grant_listing, cat.role_docs, cat.namespace_listing, current), folder, "next_state")
    finally:
        current.unpersist()
    return changes


def import_database_grants(spark: SparkSession, root: str) -> DataFrame:
    """Adopt existing database grants named by import requests into the recorded state.

    Writes the whole recorded state with the adopted grant resources, each under its grant
    id as address, in the columns of ``grant_sets``, and the malformed or unresolved requests
    as violations; returns one row per request.
    """
    cat = Catalog(spark, root)
    result = resolve.import_database_grants(cat.catalog_requests, cat.role_docs, cat.grant_listing)
    folder = version_folder(spark, "import_database_grants", root)
    result = read_table(spark, write_table(result, folder, "requests"))
    adopted = result.filter(F.col("status") == "ok").select(
        F.lit("state").alias("snapshot"), F.col("grant_id").alias("address"), F.lit("database").alias("scope"),
        F.lit(1).alias("schema_version"), "grant_id", "role_id", F.lit(None).cast("string").alias("role_name"), "warehouse_id", "database_id",
        F.lit(None).cast("string").alias("database_name"), "privileges", "privileges_with_grant",
    ).dropDuplicates(["address"])
    others = cat.grant_sets.filter("snapshot = 'state'").join(adopted, "address", "left_anti").select(*adopted.columns)
    write_table(others.union(adopted), folder, "grant_sets")
    write_table(
        result.filter(F.col("status") != "ok").select(
            F.lit("database_grants").alias("kind"), F.col("request_id").cast("string").alias("address"),
            F.lit("import_id").alias("attribute"), F.col("status").alias("code"), F.lit(None).cast("string").alias("value"),
        ),
        folder, "violations",
    )
    return result


def next_grant_sets(spark: SparkSession, root: str) -> DataFrame:
    """The recorded grant resources after both grant reconciles, written as the next run's recorded rows."""
    cat = Catalog(spark, root)
    nxt = next_state.next_grant_sets(cat.grant_sets, cat.grant_listing, cat.role_docs, cat.namespace_listing)
    return read_table(spark, write_table(nxt, version_folder(spark, "next_grant_sets", root), "grant_sets"))
