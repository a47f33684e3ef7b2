"""Every job by name, for the command line and for tests.

Each job is a function of ``(spark, root)`` returning a DataFrame; ``root`` is the folder
holding the exports as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from access_ledger.plans import catalog, grants, history, listings, lookups, memberships, resources, roles
from access_ledger.streaming import ingest, refresh

JOBS = {
    # grants
    "diff_database_grants": grants.diff_database_grants,
    "diff_warehouse_grants": grants.diff_warehouse_grants,
    "expand_grants": grants.expand_grants,
    "collapse_grants": grants.collapse_grants,
    "list_role_grants": grants.list_role_grants,
    "derive_ids": grants.derive_ids,
    "validate_privileges": grants.validate_privileges,
    "refresh_grant_sets": grants.refresh_grant_sets,
    "upgrade_grants": grants.upgrade_grants,
    "teardown_deleted_grants": grants.teardown_deleted_grants,
    "unmanaged_grants_report": grants.unmanaged_grants_report,
    "grants_without_role_document": grants.grants_without_role_document,
    "grants_on_listed_databases": grants.grants_on_listed_databases,
    "grant_batches": grants.grant_batches,
    "plan_grant_changes": grants.plan_grant_changes,
    "apply_grant_changes": grants.apply_grant_changes,
    "shared_grant_keys": grants.shared_grant_keys,
    "next_grant_sets": grants.next_grant_sets,
    "reconcile_database_grants": grants.reconcile_database_grants,
    "reconcile_warehouse_grants": grants.reconcile_warehouse_grants,
    "import_database_grants": grants.import_database_grants,
    # memberships and roles
    "member_directory": memberships.member_directory,
    "directory_email_conflicts": memberships.directory_email_conflicts,
    "expand_members": memberships.expand_members,
    "member_batches_bounded": memberships.member_batches_bounded,
    "collapse_members": memberships.collapse_members,
    "flatten_role_members": memberships.flatten_role_members,
    "latest_role_documents": memberships.latest_role_documents,
    "resolve_members": memberships.resolve_members,
    "validate_member_overlap": memberships.validate_member_overlap,
    "diff_members": memberships.diff_members,
    "member_batches": memberships.member_batches,
    "apply_membership_changes": memberships.apply_membership_changes,
    "teardown_deleted_memberships": memberships.teardown_deleted_memberships,
    "refresh_memberships": memberships.refresh_memberships,
    "offboard_departed_members": memberships.offboard_departed_members,
    "next_membership_sets": memberships.next_membership_sets,
    "reconcile_role_memberships": memberships.reconcile_role_memberships,
    "flatten_role_children": roles.flatten_role_children,
    "role_hierarchy_closure": roles.role_hierarchy_closure,
    "role_cycles": roles.role_cycles,
    "effective_database_access": roles.effective_database_access,
    "check_role_edges": roles.check_role_edges,
    "diff_role_edges": roles.diff_role_edges,
    "reconcile_role_edges": roles.reconcile_role_edges,
    "guard_role_deletes": roles.guard_role_deletes,
    "lookup_roles": roles.lookup_roles,
    "machine_identity_access": roles.machine_identity_access,
    "role_components": roles.role_components,
    "redundant_role_edges": roles.redundant_role_edges,
    "refresh_roles": roles.refresh_roles,
    # other resources
    "plan_resource_changes": resources.plan_resource_changes,
    "apply_resource_changes": resources.apply_resource_changes,
    "refresh_storage_profiles": resources.refresh_storage_profiles,
    "refresh_warehouses": resources.refresh_warehouses,
    "refresh_databases": resources.refresh_databases,
    "refresh_service_accounts": resources.refresh_service_accounts,
    "refresh_role_mappings": resources.refresh_role_mappings,
    "upgrade_databases": resources.upgrade_databases,
    "upgrade_recorded_state": resources.upgrade_recorded_state,
    "reconcile_storage_profiles": resources.reconcile_storage_profiles,
    "moved_resources": resources.moved_resources,
    "quarantine_resource_rows": resources.quarantine_resource_rows,
    "duplicate_addresses": resources.duplicate_addresses,
    "validate_required": resources.validate_required,
    # lookups, imports and documents
    "lookup_warehouses": lookups.lookup_warehouses,
    "lookup_storage_profiles": lookups.lookup_storage_profiles,
    "lookup_databases": lookups.lookup_databases,
    "suggest_names": lookups.suggest_names,
    "warehouse_name_conflicts": lookups.warehouse_name_conflicts,
    "dangling_references": lookups.dangling_references,
    "resolve_import_requests": lookups.resolve_import_requests,
    "render_access_policies": lookups.render_access_policies,
    "render_compute_configs": lookups.render_compute_configs,
    # listing responses
    "ingest_listing_pages": listings.ingest_listing_pages,
    "expand_listing_grants": listings.expand_listing_grants,
    # the past
    "grant_history": history.grant_history,
    "lookups_as_of": history.lookups_as_of,
    "refresh_changed_keys": history.refresh_changed_keys,
    # streams
    "stream_membership_refresh": refresh.stream_membership_refresh,
    "stream_grant_refresh": refresh.stream_grant_refresh,
    "stream_listing_ingest": ingest.stream_listing_ingest,
    # whole catalog
    "audit_catalog_access": catalog.audit_catalog_access,
    "detect_resource_drift": catalog.detect_resource_drift,
    "plan_catalog_imports": catalog.plan_catalog_imports,
    "declare_existing_catalog": catalog.declare_existing_catalog,
    "audit_database_locations": catalog.audit_database_locations,
    "reconcile_whole_catalog": catalog.reconcile_whole_catalog,
}

SQL_DIR = os.path.join(os.path.dirname(__file__), "plans", "sql")


def reference_sql() -> dict[str, str]:
    """DuckDB reference SQL by job name, over views named like the exports."""
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f)) as fh:
                out[f[:-4]] = fh.read()
    return out
