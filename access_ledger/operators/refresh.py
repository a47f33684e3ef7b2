"""Drift detection: overlay what the service reports onto recorded resources.

Each refresh keeps one row per recorded address and labels it ``unchanged``,
``drifted``, ``dropped`` or ``error``.  Which fields are overwritten, kept when absent,
or never refreshed differs per kind and is spelled out on each function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from access_ledger.functions.attributes import ALL_ATTRIBUTES, parse_attributes
from access_ledger.functions.columns import join_ids, sets_equal
from access_ledger.operators.exports import GRANT_KEY, current_grants, database_names, latest_role_docs
from access_ledger.operators.reshape import collapse_grants, document_member_sets


def parse_resources(resource_snapshots: DataFrame) -> DataFrame:
    """One row per ``(snapshot, kind, address)`` whose attributes parse as a JSON object.

    Repeated rows count once; ``conflict`` is true when the address has several distinct
    rows (the values are then those of the greatest row).  Distinct rows are gathered per
    address in one aggregation (an address has a handful at most), so deduplication and
    conflict detection share a single shuffle.  Carries every typed attribute column.
    """
    parsed = parse_attributes(resource_snapshots).filter(~F.coalesce(F.col("reason").isin("not_json", "not_object"), F.lit(False)))
    cols = ["schema_version", "attributes", *ALL_ATTRIBUTES]
    per = parsed.groupBy("snapshot", "kind", "address").agg(F.collect_set(F.struct(*cols)).alias("__rows"))
    return per.select(
        "snapshot", "kind", "address", (F.size("__rows") > 1).alias("conflict"), F.array_max("__rows").alias("__r")
    ).select("snapshot", "kind", "address", "conflict", *[F.col(f"__r.{c}").alias(c) for c in cols])


def resource_rows(resource_snapshots: DataFrame, kind: str, snapshot: str = "state", attrs=(), parsed: DataFrame | None = None) -> DataFrame:
    """The parsed rows of one kind and snapshot: ``address, conflict, schema_version, attributes, *attrs``.

    ``parsed`` is the output of ``parse_resources`` when a job refreshes several kinds and
    parses the snapshots once; otherwise only this kind's rows are read and parsed.
    """
    if parsed is None:
        rows = resource_snapshots.filter((F.col("snapshot") == snapshot) & (F.col("kind") == kind))
        parsed = parse_resources(rows)
    base = parsed.filter((F.col("snapshot") == snapshot) & (F.col("kind") == kind))
    return base.select("address", "conflict", "schema_version", "attributes", *attrs)


def _differs(pairs) -> Column:
    out = F.lit(False)
    for new, old in pairs:
        out = out | ~F.col(new).eqNullSafe(F.col(old))
    return out


def _matches(df: DataFrame, key: str, cols) -> DataFrame:
    """Per ``key``: the number of distinct ``cols`` rows and one of them."""
    d = df.select(key, *cols).distinct()
    return d.groupBy(key).agg(F.count(F.lit(1)).alias("__matches"), F.max(F.struct(*cols)).alias("__m")).select(
        key, "__matches", *[F.col(f"__m.{c}").alias(f"obs_{c}") for c in cols]
    )


def refresh_storage_profiles(resource_snapshots: DataFrame, storage_profiles: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Overwrite region, bucket, role ARN and external id from the profile listing (null when absent)."""
    fields = ["region", "s3_bucket_name", "role_arn", "external_id"]
    rec = resource_rows(resource_snapshots, "storage_profile", attrs=["id", *fields], parsed=parsed)
    obs = _matches(storage_profiles.withColumnRenamed("profile_id", "id"), "id", fields)
    j = rec.join(obs, "id", "left")
    ok = ~F.col("conflict") & (F.coalesce(F.col("__matches"), F.lit(0)) == 1)
    out = [F.when(ok, F.col(f"obs_{f}")).otherwise(F.col(f)).alias(f"new_{f}") for f in fields]
    j = j.select("*", *out)
    status = F.when(~ok, F.lit("error")).when(_differs([(f"new_{f}", f) for f in fields]), F.lit("drifted")).otherwise(F.lit("unchanged"))
    return j.select("address", "id", *[F.col(f"new_{f}").alias(f) for f in fields], status.alias("status"))


def refresh_warehouses(resource_snapshots: DataFrame, warehouse_listing: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Storage profile overwritten from the listing; name replaced unless the listing has none."""
    rec = resource_rows(resource_snapshots, "warehouse", attrs=["id", "name", "storage_profile"], parsed=parsed)
    obs = _matches(
        warehouse_listing.select(F.col("warehouse_id").alias("id"), F.col("name").alias("lname"), F.col("storage_profile_id").alias("lprofile")),
        "id", ["lname", "lprofile"],
    )
    j = rec.join(obs, "id", "left")
    ok = ~F.col("conflict") & (F.coalesce(F.col("__matches"), F.lit(0)) == 1)
    j = j.select(
        "*",
        F.when(ok, F.coalesce(F.col("obs_lname"), F.col("name"))).otherwise(F.col("name")).alias("new_name"),
        F.when(ok, F.col("obs_lprofile")).otherwise(F.col("storage_profile")).alias("new_profile"),
    )
    status = F.when(~ok, F.lit("error")).when(_differs([("new_name", "name"), ("new_profile", "storage_profile")]), F.lit("drifted")).otherwise(F.lit("unchanged"))
    return j.select("address", "id", F.col("new_name").alias("name"), F.col("new_profile").alias("storage_profile"), status.alias("status"))


def refresh_databases(resource_snapshots: DataFrame, namespace_listing: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Name and location from the namespace listing; unlisted databases are ``dropped``.

    A match without a location, several distinct matches, a version-0 row without id
    or conflicting recorded rows are ``error`` and keep the recorded values.
    """
    rec = resource_rows(resource_snapshots, "database", attrs=["id", "warehouse_id", "name", "location"], parsed=parsed)
    listed = database_names(namespace_listing).select(
        "warehouse_id", F.col("database_id").alias("id"), F.col("name").alias("lname"), F.col("location").alias("llocation")
    ).distinct()
    obs = listed.groupBy("warehouse_id", "id").agg(
        F.count(F.lit(1)).alias("__matches"), F.max(F.struct("lname", "llocation")).alias("__m")
    ).select("warehouse_id", "id", "__matches", F.col("__m.lname").alias("obs_name"), F.col("__m.llocation").alias("obs_location"))
    j = rec.join(obs, ["warehouse_id", "id"], "left")
    matches = F.coalesce(F.col("__matches"), F.lit(0))
    error = F.col("conflict") | F.col("id").isNull() | (matches > 1) | ((matches == 1) & F.col("obs_location").isNull())
    dropped = ~error & (matches == 0)
    j = j.select(
        "*",
        F.when(error, F.col("name")).when(dropped, F.lit(None)).otherwise(F.col("obs_name")).alias("new_name"),
        F.when(error, F.col("location")).when(dropped, F.lit(None)).otherwise(F.col("obs_location")).alias("new_location"),
    )
    status = (
        F.when(error, F.lit("error")).when(dropped, F.lit("dropped"))
        .when(_differs([("new_name", "name"), ("new_location", "location")]), F.lit("drifted")).otherwise(F.lit("unchanged"))
    )
    return j.select("address", "warehouse_id", "id", F.col("new_name").alias("name"), F.col("new_location").alias("location"), status.alias("status"))


def refresh_roles(resource_snapshots: DataFrame, role_docs: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Check recorded roles by exact name; nothing is overwritten, a missing role is an error."""
    rec = resource_rows(resource_snapshots, "role", attrs=["id", "name", "force_destroy"], parsed=parsed)
    docs = latest_role_docs(role_docs, by="name", columns=["role_id"]).select("name", F.col("role_id").alias("observed_id"))
    j = rec.join(docs, "name", "left")
    status = F.when(~F.col("conflict") & F.col("observed_id").isNotNull(), F.lit("unchanged")).otherwise(F.lit("error"))
    return j.select("address", "id", "name", "force_destroy", "observed_id", status.alias("status"))


def observed_by_id(resource_snapshots: DataFrame, kind: str, attrs, parsed: DataFrame | None = None) -> DataFrame:
    obs = resource_rows(resource_snapshots, kind, snapshot="observed", attrs=["id", *attrs], parsed=parsed)
    obs = obs.filter(F.col("id").isNotNull())
    return _matches(obs, "id", list(attrs))


def refresh_service_accounts(resource_snapshots: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Credential key overwritten from the observed record; name and role kept when absent."""
    rec = resource_rows(resource_snapshots, "service_account", attrs=["id", "name", "role_id", "credential_key"], parsed=parsed)
    obs = observed_by_id(resource_snapshots, "service_account", ["name", "role_id", "credential_key"], parsed)
    j = rec.join(obs, "id", "left")
    ok = ~F.col("conflict") & (F.coalesce(F.col("__matches"), F.lit(0)) == 1)
    j = j.select(
        "*",
        F.when(ok, F.coalesce("obs_name", "name")).otherwise(F.col("name")).alias("new_name"),
        F.when(ok, F.coalesce("obs_role_id", "role_id")).otherwise(F.col("role_id")).alias("new_role_id"),
        F.when(ok, F.col("obs_credential_key")).otherwise(F.col("credential_key")).alias("new_key"),
    )
    status = F.when(~ok, F.lit("error")).when(
        _differs([("new_name", "name"), ("new_role_id", "role_id"), ("new_key", "credential_key")]), F.lit("drifted")
    ).otherwise(F.lit("unchanged"))
    return j.select(
        "address", "id", F.col("new_name").alias("name"), F.col("new_role_id").alias("role_id"),
        F.col("new_key").alias("credential_key"), status.alias("status"),
    )


def refresh_role_mappings(resource_snapshots: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Fill only missing name and role id from the observed record; the ARN is never refreshed."""
    rec = resource_rows(resource_snapshots, "role_mapping", attrs=["id", "name", "role_id", "aws_role_arn"], parsed=parsed)
    obs = observed_by_id(resource_snapshots, "role_mapping", ["name", "role_id", "aws_role_arn"], parsed)
    j = rec.join(obs, "id", "left")
    ok = ~F.col("conflict") & (F.coalesce(F.col("__matches"), F.lit(0)) == 1)
    return j.select(
        "address", "id",
        F.when(ok, F.coalesce("name", "obs_name")).otherwise(F.col("name")).alias("name"),
        F.when(ok, F.coalesce("role_id", "obs_role_id")).otherwise(F.col("role_id")).alias("role_id"),
        "aws_role_arn",
        F.when(ok, ~F.col("obs_aws_role_arn").eqNullSafe(F.col("aws_role_arn"))).alias("arn_differs"),
        F.when(ok, F.lit("unchanged")).otherwise(F.lit("error")).alias("status"),
    )


def refresh_memberships(membership_sets: DataFrame, role_docs: DataFrame) -> DataFrame:
    """Both email sets overwritten from the role's latest document; drift compares as sets."""
    rec = membership_sets.filter(F.col("snapshot") == "state").distinct()
    rec = rec.groupBy("address").agg(F.max(F.struct("role_name", "admin_members", "members")).alias("__r")).select(
        "address", "__r.role_name", "__r.admin_members", "__r.members"
    )
    docs = document_member_sets(latest_role_docs(role_docs, by="name")).select(
        F.col("name").alias("role_name"), F.col("admin_members").alias("doc_admins"), F.col("members").alias("doc_members"), F.lit(True).alias("__found")
    )
    j = rec.join(docs, "role_name", "left")
    found = F.coalesce(F.col("__found"), F.lit(False))
    drifted = ~sets_equal("doc_admins", "admin_members") | ~sets_equal("doc_members", "members")
    return j.select(
        "address", "role_name",
        F.when(found, F.col("doc_admins")).otherwise(F.array_sort("admin_members")).alias("admin_members"),
        F.when(found, F.col("doc_members")).otherwise(F.array_sort("members")).alias("members"),
        F.when(~found, F.lit("error")).when(drifted, F.lit("drifted")).otherwise(F.lit("unchanged")).alias("status"),
    )


def refresh_grant_sets(grant_sets: DataFrame, grant_listing: DataFrame) -> DataFrame:
    """Both privilege sets and the id refreshed from each key's latest fetch; drift flagged.

    Only the recorded keys' rows of the export are read into the latest-fetch step, one
    scope at a time.  A key with no export rows gets two null sets.
    """
    rec = grant_sets.filter((F.col("snapshot") == "state") & (F.col("schema_version") == 1)).distinct()
    rec = rec.groupBy("address").agg(F.max(F.struct(*GRANT_KEY, "privileges", "privileges_with_grant")).alias("__r")).select(
        "address", *[F.col(f"__r.{c}").alias(c) for c in (*GRANT_KEY, "privileges", "privileges_with_grant")]
    )
    recorded_keys = {
        "database": rec.filter(F.col("scope") == "database").select("warehouse_id", "database_id", "role_id"),
        "warehouse": rec.filter(F.col("scope") == "warehouse").select("warehouse_id", "role_id"),
    }
    current = current_grants(grant_listing, scope="database", keys=recorded_keys["database"]).unionByName(
        current_grants(grant_listing, scope="warehouse", keys=recorded_keys["warehouse"])
    )
    sets = collapse_grants(current).select(
        *GRANT_KEY, F.col("privileges").alias("new_plain"), F.col("privileges_with_grant").alias("new_with_grant")
    )
    r, s = rec.alias("r"), sets.alias("s")
    cond = None
    for c in GRANT_KEY:
        e = r[c].eqNullSafe(s[c])
        cond = e if cond is None else cond & e
    j = r.join(s, cond, "left").select(
        *[r[c] for c in GRANT_KEY], "address", r["privileges"], r["privileges_with_grant"], "new_plain", "new_with_grant"
    )
    grant_id = F.when(F.col("scope") == "warehouse", join_ids("warehouse_id", "role_id")).otherwise(
        join_ids("warehouse_id", "database_id", "role_id")
    )
    drifted = ~sets_equal("new_plain", "privileges") | ~sets_equal("new_with_grant", "privileges_with_grant")
    return j.select(
        "address", "scope", grant_id.alias("grant_id"),
        F.col("new_plain").alias("privileges"), F.col("new_with_grant").alias("privileges_with_grant"),
        F.when(drifted, F.lit("drifted")).otherwise(F.lit("unchanged")).alias("status"),
    )

