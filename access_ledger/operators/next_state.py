"""The recorded state after a reconcile, in the shape that the next run reads.

Resources are recorded whole, as they are declared, so an address whose sets are empty
stays and a resource that could not be changed keeps what it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_ledger.functions.columns import clean_set, join_ids, null_if_empty, set_or_empty
from access_ledger.operators.reconcile import DATABASE_PRIVILEGES, has_bad_privilege, pick_one, role_edges
from access_ledger.operators.refresh import refresh_grant_sets
from access_ledger.operators.resolve import upgrade_grants

_SETS = ["privileges", "privileges_with_grant"]
_GRANT_COLUMNS = ["scope", "warehouse_id", "role_name", "database_name", *_SETS, "role_id", "database_id", "grant_id"]


def next_grant_sets(
    grant_sets: DataFrame, grant_listing: DataFrame, role_docs: DataFrame, namespace_listing: DataFrame, current: DataFrame | None = None
) -> DataFrame:
    """The recorded grant resources after a reconcile, one row per address in the columns of ``grant_sets``.

    A valid declared resource is recorded as declared.  One whose declared database labels
    are not allowed keeps its recorded key with the current grants there.  A resource no
    longer declared is gone, but a version-0 record whose names don't resolve stays as it is.
    Sets are sorted and distinct; an empty one is null.

    ``current`` has the current grants of recorded resources (``address``, ``privilege``,
    ``with_grant``) where a job has them already; otherwise they are read from the export.
    """
    bad = (F.col("scope") == "database") & (has_bad_privilege(_SETS[0], DATABASE_PRIVILEGES) | has_bad_privilege(_SETS[1], DATABASE_PRIVILEGES))
    desired = grant_sets.filter("snapshot = 'desired'").groupBy("address").agg(
        F.max(F.struct(*_GRANT_COLUMNS)).alias("row"), F.bool_or(bad).alias("invalid")
    )
    declared = desired.filter("NOT invalid").select("address", F.lit(1).alias("schema_version"), "row.*")
    recorded = pick_one(grant_sets.filter("snapshot = 'state'"), ["address"], ["schema_version", *_GRANT_COLUMNS])
    recorded = recorded.join(declared, "address", "left_anti")
    old = recorded.filter("schema_version = 0")
    upgraded = upgrade_grants(old.withColumn("snapshot", F.lit("state")), role_docs, namespace_listing).filter("status = 'upgraded'")
    stuck = old.join(upgraded, "address", "left_anti")
    known = recorded.filter("schema_version = 1").unionByName(
        old.drop("role_id", "database_id").join(upgraded.select("address", "role_id", "database_id"), "address").withColumn("schema_version", F.lit(1))
    ).join(desired.filter("invalid"), "address", "left_semi")
    if current is None:
        sets = refresh_grant_sets(known.withColumn("snapshot", F.lit("state")), grant_listing).select("address", *_SETS)
    else:
        sets = current.groupBy("address").agg(
            *(F.collect_set(F.when(F.col("with_grant") == option, F.col("privilege"))).alias(c) for c, option in zip(_SETS, (False, True), strict=True))
        )
    rows = declared.unionByName(known.drop(*_SETS).join(sets, "address", "left")).unionByName(stuck)

    upright = F.col("schema_version") == 1
    grant_id = F.when(F.col("scope") == "warehouse", join_ids("warehouse_id", "role_id")).otherwise(join_ids("warehouse_id", "database_id", "role_id"))
    return rows.select(
        F.lit("state").alias("snapshot"), "address", "scope", F.col("schema_version").cast("int"),
        F.when(upright, grant_id).otherwise(F.col("grant_id")).alias("grant_id"), "role_id",
        F.when(~upright, F.col("role_name")).alias("role_name"), "warehouse_id", "database_id",
        F.when(~upright, F.col("database_name")).alias("database_name"),
        *[null_if_empty(clean_set(c)).alias(c) for c in _SETS],
    )


def next_membership_sets(membership_sets: DataFrame, blocked: DataFrame) -> DataFrame:
    """The recorded memberships after a reconcile, one row per address in the columns of ``membership_sets``.

    An address takes its declared row, and has none if it is no longer declared.  If its role
    is among ``blocked`` (``role_name``), nothing was changed there, so it keeps its recorded row.
    Emails stay as written; sets are sorted and distinct, and never null.
    """
    columns = ["role_name", "admin_members", "members"]

    def side(snapshot: str) -> DataFrame:
        rows = pick_one(membership_sets.filter(F.col("snapshot") == snapshot), ["address"], columns)
        return rows.select("address", F.struct(*columns).alias(snapshot))

    rows = side("desired").join(side("state"), "address", "full_outer")
    held = blocked.select(F.col("role_name").alias("role"), F.lit(True).alias("held")).distinct()
    rows = rows.withColumn("role", F.coalesce("desired.role_name", "state.role_name")).join(held, "role", "left")
    kept = rows.select("address", F.when(F.col("held"), F.col("state")).otherwise(F.col("desired")).alias("row")).filter("row IS NOT NULL")
    return kept.select(
        F.lit("state").alias("snapshot"), "address", "row.role_name",
        set_or_empty("row.admin_members").alias("admin_members"), set_or_empty("row.members").alias("members"),
    )


def next_role_edges(resource_snapshots: DataFrame, unread: DataFrame) -> DataFrame:
    """The recorded role edges after a reconcile: ``address``, ``parent_role_name``, ``child_role_name``.

    These are the declared edges, and of the others those in ``unread``, whose parent has no
    document, so that nobody could tell whether they are still there.
    """
    pair = ["parent_role_name", "child_role_name"]
    edges = role_edges(resource_snapshots).filter("reason IS NULL")
    declared = pick_one(edges.filter("snapshot = 'desired'"), ["address"], pair)
    recorded = pick_one(edges.filter("snapshot = 'state'"), ["address"], pair).join(unread, pair, "left_semi")
    return declared.unionByName(recorded.join(declared, "address", "left_anti").select("address", *pair))
