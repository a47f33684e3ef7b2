"""Validators: every finding is a row, so one bad record never fails a whole job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_ledger.functions.attributes import REQUIRED_ATTRIBUTES, parse_attributes
from access_ledger.functions.columns import join_ids
from access_ledger.operators.exports import current_grants, grant_rows, latest_role_docs
from access_ledger.operators.reconcile import DATABASE_PRIVILEGES, deleted_addresses, role_edges
from access_ledger.operators.reshape import grant_kind

VIOLATION_COLUMNS = ("kind", "address", "attribute", "code", "value")


def validate_privileges(grant_sets: DataFrame, allowed=DATABASE_PRIVILEGES) -> DataFrame:
    """Every null element and every label outside ``allowed`` in declared database grant sets.

    ``position`` is the element's 1-based index in the array as stored; every bad element
    is reported, not only the first.
    """
    desired = grant_sets.filter((F.col("snapshot") == "desired") & (F.col("scope") == "database"))
    rows = None
    for attr in ("privileges", "privileges_with_grant"):
        part = desired.select("address", F.lit(attr).alias("attribute"), F.posexplode(attr).alias("__pos", "value"))
        rows = part if rows is None else rows.unionByName(part)
    bad = rows.filter(F.col("value").isNull() | ~F.col("value").isin(*allowed))
    return bad.select(
        "address", "attribute", (F.col("__pos") + 1).cast("int").alias("position"), "value",
        F.when(F.col("value").isNull(), F.lit("null_element")).otherwise(F.lit("not_allowed")).alias("code"),
    ).distinct()


def validate_required(resource_snapshots: DataFrame, grant_sets: DataFrame, membership_sets: DataFrame) -> DataFrame:
    """Declared resources missing a required attribute (absent or null; empty is present)."""
    rs = parse_attributes(resource_snapshots.filter(F.col("snapshot") == "desired"))
    rs = rs.filter(~F.coalesce(F.col("reason").isin("not_json", "not_object"), F.lit(False)))
    checks = F.array(*[
        F.when((F.col("kind") == k) & F.col(a).isNull(), F.lit(a))
        for k, attrs in REQUIRED_ATTRIBUTES.items() for a in attrs
    ])
    res = rs.select("kind", "address", F.explode(F.array_compact(checks)).alias("attribute"))
    ms = membership_sets.filter(F.col("snapshot") == "desired")
    mem = ms.select(
        F.lit("membership").alias("kind"), "address",
        F.explode(F.array_compact(F.array(*[F.when(F.col(a).isNull(), F.lit(a)) for a in ("role_name", "admin_members", "members")]))).alias("attribute"),
    )
    gs = grant_sets.filter(F.col("snapshot") == "desired").withColumn("kind", grant_kind())
    need = {"database_grants": ("role_id", "warehouse_id", "database_id"), "warehouse_grants": ("role_id", "warehouse_id")}
    gchecks = F.array(*[F.when((F.col("kind") == k) & F.col(a).isNull(), F.lit(a)) for k, attrs in need.items() for a in attrs])
    grants = gs.filter(F.col("kind").isNotNull()).select("kind", "address", F.explode(F.array_compact(gchecks)).alias("attribute"))
    return res.unionByName(mem).unionByName(grants).distinct()


def validate_member_overlap(membership_sets: DataFrame) -> DataFrame:
    """Emails declared both as admin and as plain member of one role (rows with a null set skipped)."""
    desired = membership_sets.filter(
        (F.col("snapshot") == "desired") & F.col("admin_members").isNotNull() & F.col("members").isNotNull()
    ).distinct()
    rows = desired.select("address", "role_name", F.explode(F.array_intersect("admin_members", "members")).alias("email"))
    return rows.filter(F.col("email").isNotNull()).groupBy("address", "email").agg(F.max("role_name").alias("role_name")).select(
        "address", "role_name", "email"
    )


def _different_rows(df: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the distinct rows; a hash of the whole row tells them apart, so the rest isn't shuffled."""
    whole = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})  # unlike a hash of columns, it shows where nulls are
    return df.select(*columns, F.xxhash64(whole).alias("row_hash")).distinct()


def duplicate_addresses(grant_sets: DataFrame, membership_sets: DataFrame, resource_snapshots: DataFrame) -> DataFrame:
    """Addresses with two or more distinct rows inside one snapshot, per source table."""
    g = _different_rows(grant_sets, "snapshot", "address", "scope").groupBy("snapshot", "address").agg(F.max("scope").alias("kind"), F.count(F.lit(1)).alias("rows"))
    m = _different_rows(membership_sets, "snapshot", "address").groupBy("snapshot", "address").agg(F.lit("membership").alias("kind"), F.count(F.lit(1)).alias("rows"))
    r = _different_rows(resource_snapshots, "snapshot", "kind", "address").groupBy("snapshot", "kind", "address").agg(F.count(F.lit(1)).alias("rows"))
    parts = [
        g.select(F.lit("grant_sets").alias("source"), "snapshot", "kind", "address", "rows"),
        m.select(F.lit("membership_sets").alias("source"), "snapshot", "kind", "address", "rows"),
        r.select(F.lit("resource_snapshots").alias("source"), "snapshot", "kind", "address", "rows"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.filter(F.col("rows") >= 2).select("source", "snapshot", "kind", "address", F.col("rows").cast("bigint"))


def quarantine_resource_rows(resource_snapshots: DataFrame) -> DataFrame:
    """Distinct resource rows whose text is not a JSON object of the kind's schema, with the reason."""
    parsed = parse_attributes(resource_snapshots.distinct())
    return parsed.filter(F.col("reason").isNotNull()).select("snapshot", "kind", "address", "schema_version", "attributes", "reason")


def dangling_references(
    warehouse_listing: DataFrame, storage_profiles: DataFrame, namespace_listing: DataFrame,
    grant_listing: DataFrame, role_docs: DataFrame,
) -> DataFrame:
    """References in the listings to warehouses, profiles, databases and roles that are not listed.

    Referring rows are counted per referenced id first (combined map-side, so a hot role
    referenced by a third of the export becomes one row per task), and only those counts
    meet the listed ids.
    """
    profiles = storage_profiles.select(F.col("profile_id").alias("ref_id")).distinct()
    warehouses = warehouse_listing.select(F.col("warehouse_id").alias("ref_id")).distinct()
    roles = role_docs.select(F.col("role_id").alias("ref_id")).distinct()
    databases = namespace_listing.select("warehouse_id", "database_id").distinct()

    def counted(df, source, kind, keys):
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(source)).withColumn("ref_kind", F.lit(kind))

    wh = counted(warehouse_listing.filter(F.col("storage_profile_id").isNotNull()).select(F.col("storage_profile_id").alias("ref_id")),
                 "warehouse_listing", "storage_profile", ["ref_id"]).join(profiles, "ref_id", "left_anti")
    ns = counted(namespace_listing.filter(F.col("warehouse_id").isNotNull()).select(F.col("warehouse_id").alias("ref_id")),
                 "namespace_listing", "warehouse", ["ref_id"]).join(warehouses, "ref_id", "left_anti")
    grants = grant_rows(grant_listing)
    gdb = counted(grants.filter((F.col("scope") == "database") & F.col("database_id").isNotNull()), "grant_listing", "database",
                  ["warehouse_id", "database_id"]).join(databases, ["warehouse_id", "database_id"], "left_anti").select(
        join_ids("warehouse_id", "database_id").alias("ref_id"), "rows", "source", "ref_kind"
    )
    grole = counted(grants.filter(F.col("role_id").isNotNull()).select(F.col("role_id").alias("ref_id")),
                    "grant_listing", "role", ["ref_id"]).join(roles, "ref_id", "left_anti")
    child = counted(role_docs.select(F.explode("children.id").alias("ref_id")).filter(F.col("ref_id").isNotNull()),
                    "role_docs", "role", ["ref_id"]).join(roles, "ref_id", "left_anti")
    cols = ["source", "ref_kind", "ref_id", "rows"]
    refs = wh.select(*cols).unionByName(ns.select(*cols)).unionByName(gdb.select(*cols)).unionByName(grole.select(*cols)).unionByName(child.select(*cols))
    return refs.select("source", "ref_kind", "ref_id", F.col("rows").cast("bigint"))


def warehouse_name_conflicts(warehouse_listing: DataFrame) -> DataFrame:
    """Names listed under several warehouse ids, and the id a lookup by name returns (lowest pos)."""
    rows = warehouse_listing.filter(F.col("name").isNotNull())
    return rows.groupBy("name").agg(
        F.array_sort(F.collect_set("warehouse_id")).alias("warehouse_ids"),
        F.min_by("warehouse_id", "pos").alias("winner"),
    ).filter(F.size("warehouse_ids") >= 2)


def directory_email_conflicts(org_members: DataFrame) -> DataFrame:
    """Emails listed under several member ids, and the id last-listed-wins picks."""
    rows = org_members.filter(F.col("email").isNotNull())
    return rows.groupBy("email").agg(
        F.array_sort(F.collect_set("member_id")).alias("member_ids"),
        F.max_by("member_id", F.struct("pos", "member_id")).alias("winner"),
    ).filter(F.size("member_ids") >= 2)


def check_role_edges(resource_snapshots: DataFrame, role_docs: DataFrame) -> DataFrame:
    """Recorded edges labelled ``ok``, ``parent_missing`` or ``edge_missing`` (direct children only)."""
    edges = role_edges(resource_snapshots).filter((F.col("snapshot") == "state") & F.col("reason").isNull())
    edges = edges.groupBy("address").agg(F.max(F.struct("parent_role_name", "child_role_name")).alias("__e")).select(
        "address", "__e.parent_role_name", "__e.child_role_name"
    )
    names = role_docs.select(F.col("name").alias("parent_role_name"), F.lit(True).alias("__parent")).distinct()
    docs = latest_role_docs(role_docs, by="name", columns=["children"])
    listed = docs.select(F.col("name").alias("parent_role_name"), F.explode("children.name").alias("child_role_name")).distinct().withColumn(
        "__edge", F.lit(True)
    )
    j = edges.join(names, "parent_role_name", "left").join(listed, ["parent_role_name", "child_role_name"], "left")
    status = F.when(F.col("__parent").isNull(), F.lit("parent_missing")).when(F.col("__edge").isNull(), F.lit("edge_missing")).otherwise(F.lit("ok"))
    return j.select("address", "parent_role_name", "child_role_name", status.alias("status"))


def guard_role_deletes(resource_snapshots: DataFrame, role_docs: DataFrame, grant_listing: DataFrame) -> DataFrame:
    """For each deleted role: remaining members, edges and grants, and whether deletion is blocked."""
    roles = resource_snapshots.filter(F.col("kind") == "role")
    gone = deleted_addresses(roles)
    rec = parse_attributes(roles.filter(F.col("snapshot") == "state").distinct()).filter(F.col("reason").isNull())
    rec = rec.join(gone, "address", "left_semi").select(F.col("name").alias("role_name"), F.col("id").alias("role_id"), "force_destroy")
    rec = rec.groupBy("role_name").agg(F.max(F.struct("role_id", "force_destroy")).alias("__r")).select("role_name", "__r.role_id", "__r.force_destroy")
    docs = latest_role_docs(role_docs, by="name")
    members = docs.select(F.col("name").alias("role_name"), F.size(F.array_distinct(F.filter("members.id", lambda x: x.isNotNull()))).alias("members"))
    pairs = docs.select(F.col("name").alias("parent"), F.explode("children.name").alias("child")).filter(F.col("child").isNotNull()).distinct()
    involved = pairs.select(F.col("parent").alias("role_name"), "parent", "child").unionByName(
        pairs.select(F.col("child").alias("role_name"), "parent", "child")
    ).distinct().groupBy("role_name").agg(F.count(F.lit(1)).alias("edges"))
    # The role is part of a grant's key, so the other roles' rows can go before their latest fetch is sought.
    listed = grant_listing.join(rec.select(F.col("role_id").alias("gone_id")).distinct(), F.col("role.id") == F.col("gone_id"), "left_semi")
    grants = current_grants(listed).select("role_id", "scope", "warehouse_id", "database_id", "privilege", "with_grant").distinct()
    grant_counts = grants.groupBy("role_id").agg(F.count(F.lit(1)).alias("grants"))
    j = rec.join(members, "role_name", "left").join(involved, "role_name", "left").join(grant_counts, "role_id", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("members", "edges", "grants")]
    j = j.select("role_name", "role_id", "force_destroy", *counts)
    busy = (F.col("members") > 0) | (F.col("edges") > 0) | (F.col("grants") > 0)
    verdict = F.when(busy & ~F.coalesce(F.col("force_destroy"), F.lit(False)), F.lit("blocked")).otherwise(F.lit("delete"))
    return j.select("role_name", "role_id", "force_destroy", "members", "edges", "grants", verdict.alias("verdict"))

