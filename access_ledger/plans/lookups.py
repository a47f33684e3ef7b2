"""Lookup, import, reference-check and rendering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_ledger.operators import render, resolve, suggest, validate
from access_ledger.plans.outputs import read_table, version_folder, write_table
from access_ledger.sources.tables import Catalog


def lookup_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse lookups by id or by first-listed name."""
    cat = Catalog(spark, root)
    return resolve.lookup_warehouses(cat.catalog_requests, cat.warehouse_listing)


def lookup_storage_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Storage-profile lookups by bucket name."""
    cat = Catalog(spark, root)
    return resolve.lookup_storage_profiles(cat.catalog_requests, cat.storage_profiles)


def lookup_databases(spark: SparkSession, root: str) -> DataFrame:
    """Database lookups inside a warehouse, with the storage location."""
    cat = Catalog(spark, root)
    return resolve.lookup_databases(cat.catalog_requests, cat.namespace_listing)


def warehouse_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse names listed under several ids and the id a name lookup returns."""
    return validate.warehouse_name_conflicts(Catalog(spark, root).warehouse_listing)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """References in the listings to objects that are not listed themselves."""
    cat = Catalog(spark, root)
    return validate.dangling_references(cat.warehouse_listing, cat.storage_profiles, cat.namespace_listing, cat.grant_listing, cat.role_docs)


def resolve_import_requests(spark: SparkSession, root: str) -> DataFrame:
    """Import ids turned into entity keys; malformed and unresolved ids written as violations."""
    cat = Catalog(spark, root)
    result = resolve.resolve_import_requests(cat.catalog_requests, cat.role_docs, cat.storage_profiles)
    folder = version_folder(spark, "resolve_import_requests", root)
    result = read_table(spark, write_table(result, folder, "requests"))
    write_table(result.filter(F.col("status").isin("malformed", "not_found")), folder, "violations")
    return result


def render_parameters(settings: DataFrame, *names: str) -> list[str]:
    """The values of the settings with exactly these names; a missing one is an error."""
    found = {r["setting"]: r["value"] for r in settings.filter(F.col("setting").isin(*names) & F.col("value").isNotNull()).distinct().collect()}
    if missing := [n for n in names if n not in found]:
        raise ValueError(f"render_settings lacks {', '.join(missing)}")
    return [found[n] for n in names]


def render_access_policies(spark: SparkSession, root: str) -> DataFrame:
    """Read-write, read-only and trust policies per requested bucket, with the parameters in ``render_settings``."""
    cat = Catalog(spark, root)
    parameters = render_parameters(cat.render_settings, "organization_id", "trusted_account", "signer_role_prefix")
    return render.render_access_policies(cat.catalog_requests, *parameters)


def render_compute_configs(spark: SparkSession, root: str) -> DataFrame:
    """Cluster configuration per compute-config request; ``render_settings`` has the catalog's address."""
    cat = Catalog(spark, root)
    return render.render_compute_configs(cat.catalog_requests, cat.warehouse_listing, *render_parameters(cat.render_settings, "uri_template"))


def suggest_names(spark: SparkSession, root: str) -> DataFrame:
    """The known email or role name that was probably meant for each one that does not resolve."""
    cat = Catalog(spark, root)
    return suggest.suggest_names(cat.membership_sets, cat.org_members, cat.catalog_requests, cat.role_docs)
