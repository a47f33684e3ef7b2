"""What the service holds that no recorded resource manages, with the ids to import it by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from access_ledger.functions.attributes import parse_attributes
from access_ledger.functions.columns import clean_set, join_ids, null_if_empty
from access_ledger.operators.exports import latest_role_docs
from access_ledger.operators.reshape import document_member_sets
from access_ledger.operators.resolve import upgrade_databases, upgrade_grants


def _tagged(kind: str, import_id, declared: dict, *identity) -> Column:
    """An object of the service: its kind, import id, what a recorded resource must match to manage it, and its declaration."""
    attributes = F.to_json(F.struct(*[F.col(value).alias(name) if isinstance(value, str) else value.alias(name) for name, value in declared.items()]))
    return F.struct(F.lit(kind).alias("kind"), import_id.alias("import_id"), F.array(*identity).alias("identity"), attributes.alias("declaration"))


def _same(*names: str) -> dict:
    return {name: name for name in names}


def held_objects(
    warehouse_listing: DataFrame, storage_profiles: DataFrame, namespace_listing: DataFrame,
    role_docs: DataFrame, grant_listing: DataFrame, resource_snapshots: DataFrame,
) -> DataFrame:
    """Every importable object as ``kind``, ``import_id``, ``identity`` and ``declaration``; objects that lack a part are left out.

    A role's memberships and relationships come from the latest document of its name, and a
    grant key's role names and privileges from its latest fetch.  The declaration is a JSON
    object of the attributes to declare, with the values that the service holds.
    """
    col = F.col
    warehouses = warehouse_listing.select(
        _tagged("warehouse", col("warehouse_id"), {"name": "name", "storage_profile": "storage_profile_id"}, "warehouse_id").alias("o")
    )
    profiles = storage_profiles.select(
        _tagged("storage_profile", col("s3_bucket_name"), _same("region", "s3_bucket_name", "role_arn"), "profile_id").alias("o")
    )
    database = {"warehouse_id": "warehouse_id", "name": F.array_join("namespace", ".")}
    databases = namespace_listing.select(
        _tagged("database", join_ids("warehouse_id", "database_id"), database, "warehouse_id", "database_id").alias("o")
    )
    members = {"role_name": "name"} | _same("admin_members", "members")
    member_role = F.when(col("has_members"), F.array(_tagged("role_membership", col("name"), members, "name")))
    edges = F.transform("children", lambda c: _tagged(
        "role_relationship", join_ids(col("name"), c["name"]), {"parent_role_name": "name", "child_role_name": c["name"]}, "name", c["name"]
    ))
    none = F.array().cast("array<struct<kind:string,import_id:string,identity:array<string>,declaration:string>>")
    of_role = F.concat(F.array(_tagged("role", col("name"), _same("name"), "name")), F.coalesce(member_role, none), F.coalesce(edges, none))
    documents = latest_role_docs(role_docs, by="name", columns=["children", "members"])
    sets = document_member_sets(documents.withColumn("has_members", F.size("members") > 0)).select("name", "children", "has_members", "admin_members", "members")
    roles = sets.select(F.explode(of_role).alias("o"))
    accounts = parse_attributes(resource_snapshots.filter("snapshot = 'observed' AND kind = 'service_account'"))
    accounts = accounts.select(_tagged("service_account", col("id"), _same("name", "role_id"), "id").alias("o"))
    key = [col("warehouse_id"), col("database_id"), col("role.id").alias("role_id")]
    fetches = grant_listing.filter("scope = 'database'").groupBy(*key, "fetched_at").agg(
        F.collect_set("role.name").alias("names"),
        F.collect_set(F.when(~col("withGrant"), col("privilege"))).alias("plain"),
        F.collect_set(F.when(col("withGrant"), col("privilege"))).alias("with_grant"),
    )
    latest = fetches.groupBy("warehouse_id", "database_id", "role_id").agg(
        *[F.max_by(c, "fetched_at").alias(c) for c in ("names", "plain", "with_grant")]
    )
    held = _same("warehouse_id", "database_id", "role_id") | {
        "privileges": null_if_empty(clean_set("plain")), "privileges_with_grant": null_if_empty(clean_set("with_grant"))
    }
    grants = latest.withColumn("name", F.explode("names")).select(
        _tagged("database_grants", join_ids("warehouse_id", "database_id", "name"), held, "warehouse_id", "database_id", "role_id").alias("o")
    )
    every = warehouses
    for objects in (profiles, databases, roles, accounts, grants):
        every = every.union(objects)
    return every.select("o.*").filter(col("import_id").isNotNull() & ~F.exists("identity", lambda part: part.isNull()))


#: The attributes by which a recorded resource names the object that it manages.
IDENTIFYING = {
    "warehouse": ("id",),
    "storage_profile": ("id",),
    "database": ("warehouse_id", "id"),
    "role": ("name",),
    "role_relationship": ("parent_role_name", "child_role_name"),
    "service_account": ("id",),
}


def managed_identities(
    resource_snapshots: DataFrame, membership_sets: DataFrame, grant_sets: DataFrame, role_docs: DataFrame, namespace_listing: DataFrame
) -> DataFrame:
    """``kind`` and ``identity`` of everything that a recorded resource manages.

    Records of schema version 0 manage what their upgrade resolves them to.  Rows whose
    attributes are not a JSON object manage nothing.
    """
    recorded = parse_attributes(resource_snapshots.filter(F.col("snapshot") == "state"))
    recorded = recorded.filter("reason IS NULL OR reason NOT IN ('not_json', 'not_object')").filter("kind != 'database' OR schema_version != 0")
    identity = F.lit(None).cast("array<string>")
    for kind, attributes in IDENTIFYING.items():
        identity = F.when(F.col("kind") == kind, F.array(*attributes)).otherwise(identity)
    resources = recorded.select("kind", identity.alias("identity"))
    upgraded = upgrade_databases(resource_snapshots, namespace_listing).filter("status = 'upgraded'")
    databases = upgraded.select(F.lit("database"), F.array("warehouse_id", "id"))
    members = membership_sets.filter("snapshot = 'state'").select(F.lit("role_membership"), F.array("role_name"))
    grants = grant_sets.filter("snapshot = 'state' AND scope = 'database' AND schema_version != 0")
    old = upgrade_grants(grant_sets, role_docs, namespace_listing).filter("status = 'upgraded'")
    keys = [x.select(F.lit("database_grants"), F.array("warehouse_id", "database_id", "role_id")) for x in (grants, old)]
    return resources.union(databases).union(members).union(keys[0]).union(keys[1]).distinct()


def plan_catalog_imports(held: DataFrame, managed: DataFrame) -> DataFrame:
    """``kind`` and ``import_id`` of each held object that nothing manages."""
    return held.join(managed, ["kind", "identity"], "left_anti").select("kind", "import_id").distinct()


def declare_existing_catalog(held: DataFrame, managed: DataFrame) -> DataFrame:
    """The rows of :func:`plan_catalog_imports` with the ``declaration`` under which an imported object changes nothing.

    It is null where objects that share an import id need different declarations.
    """
    same = F.min("declaration") == F.max("declaration")
    unmanaged = held.join(managed, ["kind", "identity"], "left_anti")
    return unmanaged.groupBy("kind", "import_id").agg(F.when(same, F.min("declaration")).alias("declaration"))
