"""Lookups, name resolution, state upgrades and import-id parsing.

Every lookup keeps one row per request and reports misses as a ``status`` instead of
failing the job.  Name matching is exact: case and white space matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_ledger.functions.columns import flagged_emails, is_uuid, join_ids
from access_ledger.operators.exports import (
    current_grants,
    database_names,
    directory_lookup,
    ids_by_name,
    latest_role_docs,
)
from access_ledger.operators.reconcile import upgrade_state_keys
from access_ledger.operators.refresh import resource_rows
from access_ledger.operators.reshape import collapse_grants

# Number of '/'-separated parts in each importable kind's id; the last part keeps any
# further slashes.  Kinds mapped to 0 cannot be imported.
IMPORT_PARTS = {
    "database": 2,
    "database_grants": 3,
    "role_relationship": 2,
    "role": 1,
    "role_membership": 1,
    "warehouse": 1,
    "service_account": 1,
    "storage_profile": 1,
    "warehouse_grants": 0,
    "role_mapping": 0,
}

WAREHOUSE_COLUMNS = ("warehouse_id", "name", "region", "storage_profile_id")


def requests_of(catalog_requests: DataFrame, action: str, kind: str) -> DataFrame:
    return catalog_requests.filter((F.col("action") == action) & (F.col("kind") == kind))


def _first_listed(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min_by(F.struct(*WAREHOUSE_COLUMNS), "pos").alias("__w"))


def warehouse_matches(requests: DataFrame, warehouse_listing: DataFrame) -> DataFrame:
    """Resolve ``id``/``name`` requests to one listing row: by id when given, else by name.

    By name the lowest ``pos`` wins; an empty or null name matches nothing.  Adds
    ``match`` (a struct of the listing row, null on a miss).
    """
    by_id = _first_listed(warehouse_listing, "warehouse_id").select(F.col("warehouse_id").alias("__id"), F.col("__w").alias("__wid"))
    by_name = _first_listed(warehouse_listing.filter(F.col("name") != ""), "name").select(
        F.col("name").alias("__name"), F.col("__w").alias("__wname")
    )
    j = requests.join(by_id, requests["id"] == by_id["__id"], "left").join(
        by_name, requests["id"].isNull() & (requests["name"] == by_name["__name"]), "left"
    )
    match = F.when(F.col("id").isNotNull(), F.col("__wid")).otherwise(F.col("__wname"))
    return j.select(*[requests[c] for c in requests.columns], match.alias("match"))


def lookup_warehouses(catalog_requests: DataFrame, warehouse_listing: DataFrame) -> DataFrame:
    """Warehouse lookups by id, or else by name (first listed wins), with every column and a status."""
    m = warehouse_matches(requests_of(catalog_requests, "lookup", "warehouse"), warehouse_listing)
    return m.select(
        "request_id", *[F.col(f"match.{c}").alias(c) for c in WAREHOUSE_COLUMNS],
        F.when(F.col("match").isNotNull(), F.lit("found")).otherwise(F.lit("not_found")).alias("status"),
    )


def lookup_roles(catalog_requests: DataFrame, role_docs: DataFrame) -> DataFrame:
    """Role name to the role id of its latest document; a miss is ``not_found``."""
    req = requests_of(catalog_requests, "lookup", "role").select("request_id", "name")
    docs = latest_role_docs(role_docs, by="name", columns=["role_id"])
    return req.join(docs, "name", "left").select(
        "request_id", "name", "role_id",
        F.when(F.col("role_id").isNotNull(), F.lit("found")).otherwise(F.lit("not_found")).alias("status"),
    )


def lookup_storage_profiles(catalog_requests: DataFrame, storage_profiles: DataFrame) -> DataFrame:
    """Bucket name to full profile records: one row per match, ``ambiguous`` when several."""
    req = requests_of(catalog_requests, "lookup", "storage_profile").select("request_id", F.col("name").alias("bucket"))
    cols = ["profile_id", "organization_id", "account_id", "region", "role_arn", "external_id"]
    profiles = storage_profiles.select(F.col("s3_bucket_name").alias("bucket"), *cols)
    counts = profiles.groupBy("bucket").agg(F.count(F.lit(1)).alias("__n"))
    j = req.join(profiles, "bucket", "left").join(counts, "bucket", "left")
    status = F.when(F.col("__n").isNull(), F.lit("not_found")).when(F.col("__n") > 1, F.lit("ambiguous")).otherwise(F.lit("found"))
    return j.select("request_id", *cols, status.alias("status"))


def lookup_databases(catalog_requests: DataFrame, namespace_listing: DataFrame) -> DataFrame:
    """A database inside a warehouse, by id or else by one-level name, with its location."""
    req = requests_of(catalog_requests, "lookup", "database").select("request_id", "warehouse_id", "id", "name")
    dbs = database_names(namespace_listing).select(
        F.col("warehouse_id").alias("__wh"), F.col("database_id").alias("__db"), F.col("name").alias("__dbname"),
        "single_name", F.col("location").alias("__loc"),
    ).drop_duplicates(["__wh", "__db", "__dbname", "single_name", "__loc"])
    in_warehouse = F.col("warehouse_id") == F.col("__wh")
    by_id = req.filter("id IS NOT NULL").join(dbs, in_warehouse & (F.col("id") == F.col("__db")), "left")
    by_name = req.filter("id IS NULL").join(dbs, in_warehouse & (F.col("name") == F.col("single_name")), "left")
    j = by_id.unionByName(by_name)
    per = j.groupBy("request_id", "warehouse_id", "id", "name").agg(
        F.count_distinct("__db").alias("__n"), F.max(F.struct("__db", "__dbname", "__loc")).alias("__m"),
        F.count_distinct("__loc").alias("__locs"),
    )
    status = (
        F.when(F.col("__n") == 0, F.lit("not_found")).when(F.col("__n") > 1, F.lit("ambiguous"))
        .when(F.col("__m.__loc").isNull(), F.lit("no_location")).otherwise(F.lit("found"))
    )
    single = F.col("__n") == 1
    return per.select(
        "request_id", "warehouse_id",
        F.when(single, F.col("__m.__db")).alias("database_id"),
        F.when(single, F.col("__m.__dbname")).otherwise(F.col("name")).alias("name"),
        F.when(single, F.col("__m.__loc")).alias("location"),
        status.alias("status"),
    )


def resolve_members(membership_sets: DataFrame, org_members: DataFrame) -> DataFrame:
    """Every declared membership email resolved to a member id, or ``unknown_email``."""
    desired = membership_sets.filter(F.col("snapshot") == "desired").distinct()
    rows = desired.select("address", "role_name", F.explode(flagged_emails()).alias("m")).select(
        "address", "role_name", F.col("m.email").alias("email"), F.col("m.with_admin").alias("with_admin")
    )
    rows = rows.groupBy("address", "email", "with_admin").agg(F.max("role_name").alias("role_name"))
    j = rows.join(directory_lookup(org_members), "email", "left")
    return j.select(
        "address", "role_name", "email", "with_admin", "member_id",
        F.when(F.col("member_id").isNull(), F.lit("unknown_email")).otherwise(F.lit("ok")).alias("status"),
    )


def _database_ids_by_name(namespace_listing: DataFrame) -> DataFrame:
    dbs = database_names(namespace_listing).filter(F.col("single_name").isNotNull()).select(
        "warehouse_id", F.col("single_name").alias("name"), "database_id"
    )
    return ids_by_name(dbs, ["warehouse_id", "name"], "database_id", "resolved_id")


def upgrade_databases(resource_snapshots: DataFrame, namespace_listing: DataFrame) -> DataFrame:
    """Backfill the id of version-0 recorded databases from warehouse and name; keep the location."""
    rec = resource_rows(resource_snapshots, "database", attrs=["id", "warehouse_id", "name", "location"]).filter(
        F.col("schema_version") == 0
    )
    j = rec.drop("id").join(_database_ids_by_name(namespace_listing), ["warehouse_id", "name"], "left")
    n = F.coalesce(F.col("resolved_id_count"), F.lit(0))
    status = F.when(n == 0, F.lit("not_found")).when(n > 1, F.lit("ambiguous")).otherwise(F.lit("upgraded"))
    return j.select("address", "warehouse_id", "name", F.col("resolved_id").alias("id"), "location", status.alias("status"))


def upgrade_grants(grant_sets: DataFrame, role_docs: DataFrame, namespace_listing: DataFrame) -> DataFrame:
    """Version-0 recorded database grants with role and database names replaced by ids.

    ``role_missing`` (checked first) or ``database_missing`` when a name resolves to no id
    or to several; unresolved ids and ``grant_id`` are then null.
    """
    v0 = grant_sets.filter((F.col("snapshot") == "state") & (F.col("schema_version") == 0)).distinct()
    v0 = v0.groupBy("address").agg(
        F.max(F.struct("warehouse_id", "role_name", "database_name", "privileges", "privileges_with_grant", "role_id", "database_id")).alias("__r")
    ).select("address", "__r.*")
    up = upgrade_state_keys(v0, role_docs, namespace_listing)
    role_ok = F.col("role_id").isNotNull()
    db_ok = F.col("database_id").isNotNull()
    status = F.when(~role_ok, F.lit("role_missing")).when(~db_ok, F.lit("database_missing")).otherwise(F.lit("upgraded"))
    ok = role_ok & db_ok
    return up.select(
        "address", "warehouse_id",
        F.when(role_ok, F.col("role_id")).alias("role_id"), F.when(db_ok, F.col("database_id")).alias("database_id"),
        F.when(ok, join_ids("warehouse_id", "database_id", "role_id")).alias("grant_id"),
        "privileges", "privileges_with_grant", status.alias("status"),
    )


def upgrade_recorded_state(grant_sets: DataFrame, resource_snapshots: DataFrame, role_docs: DataFrame, namespace_listing: DataFrame) -> DataFrame:
    """Version-0 recorded databases and database grants brought to version 1.

    Status ``upgraded``, ``role_missing`` (grants, checked first), ``database_missing`` or
    ``ambiguous`` when a name matches several different ids.  ``new_id`` is the database id
    for databases and ``warehouse_id/database_id/role_id`` for grants.
    """
    dbs = upgrade_databases(resource_snapshots, namespace_listing)
    db_rows = dbs.select(
        F.lit("database").alias("kind"), "address",
        F.when(F.col("status") == "not_found", F.lit("database_missing")).otherwise(F.col("status")).alias("status"),
        F.lit(None).cast("string").alias("role_id"), F.col("id").alias("database_id"), F.col("id").alias("new_id"),
    )
    v0 = grant_sets.filter((F.col("snapshot") == "state") & (F.col("schema_version") == 0)).distinct()
    v0 = v0.groupBy("address").agg(F.max(F.struct("warehouse_id", "role_name", "database_name", "role_id", "database_id")).alias("__r")).select("address", "__r.*")
    up = upgrade_state_keys(v0, role_docs, namespace_listing)
    status = (
        F.when(F.col("role_matches") == 0, F.lit("role_missing")).when(F.col("role_matches") > 1, F.lit("ambiguous"))
        .when(F.col("database_matches") == 0, F.lit("database_missing")).when(F.col("database_matches") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("upgraded"))
    )
    ok = (F.col("role_matches") == 1) & (F.col("database_matches") == 1)
    grant_rows = up.select(
        F.lit("database_grants").alias("kind"), "address", status.alias("status"),
        F.when(F.col("role_matches") == 1, F.col("role_id")).alias("role_id"),
        F.when(F.col("database_matches") == 1, F.col("database_id")).alias("database_id"),
        F.when(ok, join_ids("warehouse_id", "database_id", "role_id")).alias("new_id"),
    )
    return db_rows.unionByName(grant_rows)


def _role_ids_by_name(role_docs: DataFrame) -> DataFrame:
    return ids_by_name(role_docs.select(F.col("name").alias("__name"), "role_id"), "__name", "role_id", "__role")


def resolve_import_requests(catalog_requests: DataFrame, role_docs: DataFrame, storage_profiles: DataFrame) -> DataFrame:
    """Import ids turned into entity keys by each kind's format, with a status.

    ``malformed`` when parts are missing or empty or a database id is not a UUID;
    ``not_found`` when a role or bucket name resolves to no id or to several;
    ``not_importable`` for kinds that cannot be imported.
    """
    req = catalog_requests.filter(F.col("action") == "import")
    n = F.lit(0)
    for kind, parts in IMPORT_PARTS.items():
        n = F.when(F.col("kind") == kind, F.lit(parts)).otherwise(n)
    req = req.withColumn("__n", n)
    parts = F.when(F.col("__n") > 0, F.expr("split(import_id, '/', __n)")).otherwise(F.array(F.col("import_id")))
    req = req.withColumn("parts", parts)
    complete = (F.size("parts") == F.col("__n")) & ~F.exists("parts", lambda p: p.isNull() | (p == ""))
    uuid_ok = F.when(F.col("kind") == "database", is_uuid(F.get(F.col("parts"), 0)) & is_uuid(F.get(F.col("parts"), 1))).otherwise(F.lit(True))
    roles = _role_ids_by_name(role_docs)
    buckets = ids_by_name(storage_profiles.select(F.col("s3_bucket_name").alias("__bucket"), "profile_id"), "__bucket", "profile_id", "__profile")
    name = F.when(F.col("kind") == "database_grants", F.get(F.col("parts"), 2)).when(F.col("kind") == "storage_profile", F.get(F.col("parts"), 0))
    j = req.withColumn("__lookup", name)
    j = j.join(roles, (F.col("kind") == "database_grants") & (j["__lookup"] == roles["__name"]), "left")
    j = j.join(buckets, (F.col("kind") == "storage_profile") & (j["__lookup"] == buckets["__bucket"]), "left")
    resolved = F.when(F.col("kind") == "database_grants", F.col("__role")).when(F.col("kind") == "storage_profile", F.col("__profile"))
    needs_lookup = F.col("kind").isin("database_grants", "storage_profile")
    status = (
        F.when(F.col("__n") == 0, F.lit("not_importable"))
        .when(F.col("import_id").isNull() | ~complete | ~uuid_ok, F.lit("malformed"))
        .when(needs_lookup & resolved.isNull(), F.lit("not_found"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "request_id", "kind", "parts", status.alias("status"),
        F.when(status == "ok", resolved).alias("resolved_id"),
    )


def import_database_grants(catalog_requests: DataFrame, role_docs: DataFrame, grant_listing: DataFrame) -> DataFrame:
    """Adopt existing database grants: parse the id, resolve the role, read the key's current sets.

    Only the requested keys' rows of the export are read into the latest-fetch step.
    """
    req = requests_of(catalog_requests, "import", "database_grants").select(
        "request_id", F.expr("split(import_id, '/', 3)").alias("parts")
    )
    complete = (F.size("parts") == 3) & ~F.exists("parts", lambda p: p.isNull() | (p == ""))
    req = req.withColumn("__ok", F.coalesce(complete, F.lit(False))).select(
        "request_id", "__ok",
        F.when(F.col("__ok"), F.get(F.col("parts"), 0)).alias("warehouse_id"),
        F.when(F.col("__ok"), F.get(F.col("parts"), 1)).alias("database_id"),
        F.when(F.col("__ok"), F.get(F.col("parts"), 2)).alias("__role_name"),
    )
    roles = _role_ids_by_name(role_docs)
    j = req.join(roles, req["__role_name"] == roles["__name"], "left")
    asked = j.select("warehouse_id", "database_id", F.col("__role").alias("role_id")).dropna()
    sets = collapse_grants(current_grants(grant_listing, scope="database", keys=asked)).select(
        "warehouse_id", "database_id", F.col("role_id").alias("__role"), "privileges", "privileges_with_grant"
    )
    j = j.join(sets, ["warehouse_id", "database_id", "__role"], "left")
    status = F.when(~F.col("__ok"), F.lit("malformed")).when(F.col("__role").isNull(), F.lit("not_found")).otherwise(F.lit("ok"))
    ok = status == "ok"
    return j.select(
        "request_id",
        F.when(ok, F.col("warehouse_id")).alias("warehouse_id"), F.when(ok, F.col("database_id")).alias("database_id"),
        F.when(ok, F.col("__role")).alias("role_id"), F.when(ok, join_ids("warehouse_id", "database_id", "__role")).alias("grant_id"),
        F.when(ok, F.col("privileges")).alias("privileges"), F.when(ok, F.col("privileges_with_grant")).alias("privileges_with_grant"),
        status.alias("status"),
    )
