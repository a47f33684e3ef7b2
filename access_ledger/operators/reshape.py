"""Reshaping between set-valued resources and one-row-per-element tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_ledger.functions.attributes import parse_attributes
from access_ledger.functions.columns import flagged_emails, flagged_privileges, join_ids, null_if_empty
from access_ledger.operators.exports import GRANT_KEY, latest_role_docs

GRANT_COLUMNS = ("scope", "warehouse_id", "database_id", "role_id", "role_name", "database_name")


def grant_kind(scope="scope"):
    return F.when(F.col(scope) == "database", F.lit("database_grants")).when(
        F.col(scope) == "warehouse", F.lit("warehouse_grants")
    )


def expand_grants(grant_sets: DataFrame) -> DataFrame:
    """One row per distinct ``(snapshot, address, privilege, with_grant)``.

    ``privileges`` elements give ``with_grant`` false and ``privileges_with_grant``
    elements true; null sets and null elements give nothing.  Labels are kept as
    written.  Other columns come from the address's row (names only at version 0).
    """
    rows = grant_sets.select(
        "snapshot", "address", "scope", "warehouse_id", "database_id", "role_id",
        F.when(F.col("schema_version") == 0, F.col("role_name")).alias("role_name"),
        F.when(F.col("schema_version") == 0, F.col("database_name")).alias("database_name"),
        F.explode(flagged_privileges()).alias("p"),
    )
    return rows.groupBy("snapshot", "address", F.col("p.privilege").alias("privilege"), F.col("p.with_grant").alias("with_grant")).agg(
        F.max(F.struct(*GRANT_COLUMNS)).alias("r")
    ).select("snapshot", "address", *[F.col(f"r.{c}").alias(c) for c in GRANT_COLUMNS], "privilege", "with_grant")


def expand_members(membership_sets: DataFrame) -> DataFrame:
    """One row per distinct ``(snapshot, address, email, with_admin)``; emails kept exactly."""
    rows = membership_sets.select("snapshot", "address", "role_name", F.explode(flagged_emails()).alias("m"))
    return rows.groupBy("snapshot", "address", F.col("m.email").alias("email"), F.col("m.with_admin").alias("with_admin")).agg(
        F.max("role_name").alias("role_name")
    ).select("snapshot", "address", "role_name", "email", "with_admin")


def collapse_grants(current: DataFrame) -> DataFrame:
    """Each grant key's current grants as two sorted sets; an empty side is null.

    ``current`` is ``exports.current_grants``: one row per key, privilege and flag.
    """
    return current.groupBy(*GRANT_KEY).agg(
        F.max("role_name").alias("role_name"),
        null_if_empty(F.array_sort(F.collect_set(F.when(~F.col("with_grant"), F.col("privilege"))))).alias("privileges"),
        null_if_empty(F.array_sort(F.collect_set(F.when(F.col("with_grant"), F.col("privilege"))))).alias("privileges_with_grant"),
    )


def document_member_sets(docs: DataFrame) -> DataFrame:
    """Add ``admin_members`` and ``members``: sorted distinct emails of a document's members.

    ``withAdmin`` null reads as false.  Null emails are skipped and an empty side is ``[]``.
    Sorting is by code point.
    """
    admins = F.filter(docs["members"], lambda m: F.coalesce(m["withAdmin"], F.lit(False)) & m["email"].isNotNull())
    plain = F.filter(docs["members"], lambda m: ~F.coalesce(m["withAdmin"], F.lit(False)) & m["email"].isNotNull())
    return docs.withColumn("admin_members", F.array_sort(F.array_distinct(F.transform(admins, lambda m: m["email"])))).withColumn(
        "members", F.array_sort(F.array_distinct(F.transform(plain, lambda m: m["email"])))
    )


def collapse_members(role_docs: DataFrame) -> DataFrame:
    """Each role name's latest document as sorted admin and plain email sets."""
    docs = latest_role_docs(role_docs, by="name")
    return document_member_sets(docs).select(F.col("name").alias("role_name"), "role_id", "admin_members", "members")


def flatten_role_members(role_docs: DataFrame) -> DataFrame:
    """One row per distinct ``(role_id, member_id, with_admin)`` of each role's latest document."""
    docs = latest_role_docs(role_docs, by="role_id", columns=["name", "members"])
    rows = docs.select("role_id", F.col("name").alias("role_name"), F.explode("members").alias("m")).filter(F.col("m.id").isNotNull())
    return rows.groupBy("role_id", F.col("m.id").alias("member_id"), F.coalesce(F.col("m.withAdmin"), F.lit(False)).alias("with_admin")).agg(
        F.max("role_name").alias("role_name"), F.max("m.email").alias("email")
    ).select("role_id", "role_name", "member_id", "email", "with_admin")


def flatten_role_children(role_docs: DataFrame) -> DataFrame:
    """One row per distinct ``(role_id, child_id)`` of each role's latest document."""
    docs = latest_role_docs(role_docs, by="role_id", columns=["name", "children"])
    rows = docs.select("role_id", F.col("name").alias("role_name"), F.explode("children").alias("c")).filter(F.col("c.id").isNotNull())
    return rows.groupBy("role_id", F.col("c.id").alias("child_id")).agg(
        F.max("role_name").alias("role_name"), F.max("c.name").alias("child_name")
    ).select("role_id", "role_name", "child_id", "child_name")


def _distinct_ids(arr):
    return F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))


def latest_role_documents(role_docs: DataFrame) -> DataFrame:
    """Per role id: the latest document with member, admin and child counts and the fetch count."""
    fetches = role_docs.distinct().groupBy("role_id").agg(F.count(F.lit(1)).alias("fetches"))
    docs = latest_role_docs(role_docs, by="role_id")
    summary = docs.select(
        "role_id", "name", "fetched_at", "pos",
        F.size(_distinct_ids(F.transform("members", lambda m: m["id"]))).cast("bigint").alias("members"),
        F.size(_distinct_ids(F.transform(F.filter("members", lambda m: F.coalesce(m["withAdmin"], F.lit(False))), lambda m: m["id"]))).cast("bigint").alias("admins"),
        F.size(_distinct_ids(F.transform("children", lambda c: c["id"]))).cast("bigint").alias("children"),
    )
    return summary.join(fetches, "role_id")


def derive_ids(grant_sets: DataFrame, resource_snapshots: DataFrame) -> DataFrame:
    """Computed identifiers: composite grant ids, credential keys and role-mapping names.

    One row per distinct ``(kind, snapshot, address)``; an address with conflicting
    rows in one snapshot, or any null part, gives a null ``derived_id``.
    """
    grants = grant_sets.filter(F.col("schema_version") == 1).distinct().select(
        grant_kind().alias("kind"), "snapshot", "address",
        F.when(F.col("scope") == "database", join_ids("warehouse_id", "database_id", "role_id"))
        .otherwise(join_ids("warehouse_id", "role_id")).alias("derived_id"),
    ).filter(F.col("kind").isNotNull())
    parsed = parse_attributes(resource_snapshots.filter(F.col("kind").isin("service_account", "role_mapping")).distinct())
    resources = parsed.filter(F.col("reason").isNull()).select(
        "kind", "snapshot", "address",
        F.when(F.col("kind") == "service_account", F.col("id"))
        .otherwise(F.concat(F.col("role_id"), F.lit("-"), F.col("aws_role_arn"))).alias("derived_id"),
    )
    return grants.unionByName(resources).groupBy("kind", "snapshot", "address").agg(
        F.when(F.count(F.lit(1)) == 1, F.first("derived_id")).alias("derived_id")
    )


def list_role_grants(requests: DataFrame, grant_listing: DataFrame, namespace_listing: DataFrame) -> DataFrame:
    """For each ``(warehouse_id, database_name, role_name)`` request, every matching exported label.

    Two ascending lists that keep duplicates (every export row counts, repeated and
    older fetches included) and are empty when nothing matches.
    """
    from access_ledger.operators.exports import database_names, grant_rows

    dbs = database_names(namespace_listing).filter(F.col("single_name").isNotNull()).select(
        "warehouse_id", F.col("single_name").alias("database_name"), "database_id"
    ).distinct()
    req = requests.select("warehouse_id", "database_name", "role_name").distinct()
    targets = req.join(dbs, ["warehouse_id", "database_name"]).distinct()
    grants = grant_rows(grant_listing).filter(F.col("scope") == "database").select(
        "warehouse_id", "database_id", "role_name", "privilege", "with_grant"
    )
    hits = targets.join(grants, ["warehouse_id", "database_id", "role_name"]).select(
        "warehouse_id", "database_name", "role_name", "privilege", "with_grant"
    )
    lists = hits.groupBy("warehouse_id", "database_name", "role_name").agg(
        F.sort_array(F.collect_list(F.when(~F.col("with_grant"), F.col("privilege")))).alias("privileges"),
        F.sort_array(F.collect_list(F.when(F.col("with_grant"), F.col("privilege")))).alias("privileges_with_grant"),
    )
    empty = F.array().cast("array<string>")
    return req.join(lists, ["warehouse_id", "database_name", "role_name"], "left").select(
        "warehouse_id", "database_name", "role_name",
        F.coalesce("privileges", empty).alias("privileges"),
        F.coalesce("privileges_with_grant", empty).alias("privileges_with_grant"),
    )
