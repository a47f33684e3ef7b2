"""Resource jobs: change plans, next snapshots, refreshes, upgrades and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_ledger.operators import profiles, reconcile, refresh, renames, resolve, validate
from access_ledger.plans.lookups import render_parameters
from access_ledger.plans.outputs import read_table, version_folder, write_table
from access_ledger.sources.tables import Catalog


def plan_resource_changes(spark: SparkSession, root: str) -> DataFrame:
    """Create, delete, replace, update, unsupported, noop or invalid per managed resource.

    Unparsable rows are also written to a quarantine table.
    """
    cat = Catalog(spark, root)
    plan = reconcile.plan_resource_changes(cat.resource_snapshots)
    folder = version_folder(spark, "plan_resource_changes", root)
    write_table(validate.quarantine_resource_rows(cat.resource_snapshots), folder, "quarantine")
    return read_table(spark, write_table(plan, folder, "plan"))


def apply_resource_changes(spark: SparkSession, root: str) -> DataFrame:
    """The next recorded snapshot of non-grant resources, written as one complete version."""
    nxt = reconcile.apply_resource_changes(Catalog(spark, root).resource_snapshots)
    folder = version_folder(spark, "apply_resource_changes", root)
    return read_table(spark, write_table(nxt, folder, "next_state"))


def refresh_storage_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Recorded storage profiles refreshed from the profile listing."""
    cat = Catalog(spark, root)
    return refresh.refresh_storage_profiles(cat.resource_snapshots, cat.storage_profiles)


def refresh_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Recorded warehouses refreshed from the warehouse listing."""
    cat = Catalog(spark, root)
    return refresh.refresh_warehouses(cat.resource_snapshots, cat.warehouse_listing)


def refresh_databases(spark: SparkSession, root: str) -> DataFrame:
    """Recorded databases refreshed from the namespace listing."""
    cat = Catalog(spark, root)
    return refresh.refresh_databases(cat.resource_snapshots, cat.namespace_listing)


def refresh_service_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Recorded service accounts refreshed from observed records."""
    return refresh.refresh_service_accounts(Catalog(spark, root).resource_snapshots)


def refresh_role_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Recorded role mappings checked against observed records."""
    return refresh.refresh_role_mappings(Catalog(spark, root).resource_snapshots)


def upgrade_databases(spark: SparkSession, root: str) -> DataFrame:
    """Version-0 recorded databases with their id backfilled."""
    cat = Catalog(spark, root)
    return resolve.upgrade_databases(cat.resource_snapshots, cat.namespace_listing)


def _with_others(upgraded: DataFrame, table: DataFrame, *key: str) -> DataFrame:
    """``upgraded`` and the recorded rows of ``table`` except the version-0 rows that they replace."""
    recorded, old = table.filter("snapshot = 'state'"), F.col("schema_version").eqNullSafe(0)
    stuck = recorded.filter(old).join(upgraded.select(*key, "address"), [*key, "address"], "left_anti")
    return recorded.filter(~old).unionByName(stuck).unionByName(upgraded).select(*table.columns)


def upgrade_recorded_state(spark: SparkSession, root: str) -> DataFrame:
    """Version-0 recorded databases and database grants upgraded to version 1.

    Writes the whole state snapshot, shaped like the recorded tables: upgraded rows (grant
    resources with ids and the composite grant id; database records with their id) and all
    others as they were.  Rows that could not be resolved are also written as violations.
    Returns one status row per address.
    """
    cat = Catalog(spark, root)
    result = resolve.upgrade_recorded_state(cat.grant_sets, cat.resource_snapshots, cat.role_docs, cat.namespace_listing)
    folder = version_folder(spark, "upgrade_recorded_state", root)
    result = read_table(spark, write_table(result, folder, "upgrades"))
    upgraded = result.filter(F.col("status") == "upgraded")
    v0_grants = cat.grant_sets.filter((F.col("snapshot") == "state") & (F.col("schema_version") == 0)).dropDuplicates(["address"])
    grants = v0_grants.join(upgraded.filter(F.col("kind") == "database_grants").select("address", "role_id", "database_id", "new_id").withColumnsRenamed(
        {"role_id": "__role", "database_id": "__db"}), "address").select(
        "snapshot", "address", "scope", F.lit(1).alias("schema_version"), F.col("new_id").alias("grant_id"),
        F.col("__role").alias("role_id"), F.lit(None).cast("string").alias("role_name"), "warehouse_id",
        F.col("__db").alias("database_id"), F.lit(None).cast("string").alias("database_name"), "privileges", "privileges_with_grant",
    )
    write_table(_with_others(grants, cat.grant_sets), folder, "grant_sets")
    databases = refresh.resource_rows(cat.resource_snapshots, "database", attrs=["warehouse_id", "name", "location"]).filter(
        F.col("schema_version") == 0
    ).join(upgraded.filter(F.col("kind") == "database").select("address", F.col("database_id").alias("id")), "address").select(
        F.lit("state").alias("snapshot"), F.lit("database").alias("kind"), "address", F.lit(1).alias("schema_version"),
        F.to_json(F.struct("id", "warehouse_id", "name", "location")).alias("attributes"),
    )
    write_table(_with_others(databases, cat.resource_snapshots, "kind"), folder, "resource_snapshots")
    write_table(result.filter(F.col("status") != "upgraded"), folder, "violations")
    return result


def quarantine_resource_rows(spark: SparkSession, root: str) -> DataFrame:
    """Resource snapshot rows whose attributes are not a JSON object of the kind's schema."""
    return validate.quarantine_resource_rows(Catalog(spark, root).resource_snapshots)


def duplicate_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses with conflicting rows inside one snapshot."""
    cat = Catalog(spark, root)
    return validate.duplicate_addresses(cat.grant_sets, cat.membership_sets, cat.resource_snapshots)


def validate_required(spark: SparkSession, root: str) -> DataFrame:
    """Declared resources missing a required attribute."""
    cat = Catalog(spark, root)
    return validate.validate_required(cat.resource_snapshots, cat.grant_sets, cat.membership_sets)


def moved_resources(spark: SparkSession, root: str) -> DataFrame:
    """Resources that only got a new address; also writes the recorded state with the new addresses.

    Without the renaming, the next plan would tear these resources down and create them again.
    """
    snapshots = Catalog(spark, root).refactor_snapshots
    folder = version_folder(spark, "moved_resources", root)
    moves = read_table(spark, write_table(renames.moved_resources(snapshots), folder, "moves"))
    write_table(renames.rename_recorded(snapshots, moves), folder, "resource_snapshots")
    return moves


def reconcile_storage_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the recorded storage profiles, plan their changes and render each bucket's trust policy.

    Writes the refreshed state as one complete version, and as violations the rows that
    don't parse and the recorded profiles that the service doesn't list.
    """
    cat = Catalog(spark, root)
    parameters = render_parameters(cat.render_settings, "organization_id", "trusted_account", "signer_role_prefix")
    folder = version_folder(spark, "reconcile_storage_profiles", root)
    refreshed = read_table(spark, write_table(refresh.refresh_storage_profiles(cat.resource_snapshots, cat.storage_profiles), folder, "refreshed"))
    plan = read_table(spark, write_table(profiles.plan_storage_profiles(cat.resource_snapshots, refreshed, *parameters), folder, "plan"))
    write_table(profiles.refreshed_profile_state(cat.resource_snapshots, refreshed), folder, "next_state")
    write_table(plan.filter("action IN ('invalid', 'error')").select("address", F.col("action").alias("code"), "id"), folder, "violations")
    return plan
