"""Membership jobs: directory, expansion, resolution, diffs, payloads and reconciles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_ledger.functions.columns import SIDE_STATE
from access_ledger.operators import batches, departures, exports, next_state, reconcile, refresh, reshape, resolve, validate
from access_ledger.plans.outputs import read_table, version_folder, write_table
from access_ledger.sources.tables import Catalog

# The most entries a service request may carry in the bounded payloads.
MAX_MEMBERS = 10


def member_directory(spark: SparkSession, root: str) -> DataFrame:
    """Email to member id, the last listed id winning, with the number of ids per email."""
    return exports.member_directory(Catalog(spark, root).org_members)


def directory_email_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Emails listed under several member ids and the id that wins."""
    return validate.directory_email_conflicts(Catalog(spark, root).org_members)


def expand_members(spark: SparkSession, root: str) -> DataFrame:
    """Every membership resource's admin and plain sets as flagged rows."""
    return reshape.expand_members(Catalog(spark, root).membership_sets)


def collapse_members(spark: SparkSession, root: str) -> DataFrame:
    """Each role's latest document as sorted admin and plain email sets."""
    return reshape.collapse_members(Catalog(spark, root).role_docs)


def flatten_role_members(spark: SparkSession, root: str) -> DataFrame:
    """One row per member of each role's latest document."""
    return reshape.flatten_role_members(Catalog(spark, root).role_docs)


def latest_role_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each role's latest fetched document with its member, admin and child counts."""
    return reshape.latest_role_documents(Catalog(spark, root).role_docs)


def resolve_members(spark: SparkSession, root: str) -> DataFrame:
    """Declared membership emails resolved to member ids."""
    cat = Catalog(spark, root)
    return resolve.resolve_members(cat.membership_sets, cat.org_members)


def validate_member_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Emails declared both as admin and as plain member of one role."""
    return validate.validate_member_overlap(Catalog(spark, root).membership_sets)


def diff_members(spark: SparkSession, root: str) -> DataFrame:
    """Member removals and additions per role and tier between recorded and declared sets.

    Unknown emails block a role present on both sides; they are written as violations.
    """
    cat = Catalog(spark, root)
    changes = reconcile.diff_members(cat.membership_sets, cat.org_members)
    folder = version_folder(spark, "diff_members", root)
    write_table(reconcile.unresolved_member_emails(cat.membership_sets, cat.org_members), folder, "violations")
    return read_table(spark, write_table(changes, folder, "changes"))


def member_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per-role request payloads of the membership diff."""
    cat = Catalog(spark, root)
    return batches.member_batches(reconcile.diff_members(cat.membership_sets, cat.org_members)).select(
        "role_name", F.col("phase").cast("int"), "count", "payload"
    )


def member_batches_bounded(spark: SparkSession, root: str) -> DataFrame:
    """The membership diff as request payloads of bounded size, removals written apart from additions."""
    cat = Catalog(spark, root)
    payloads = batches.member_batches_bounded(reconcile.diff_members(cat.membership_sets, cat.org_members), MAX_MEMBERS)
    path = write_table(payloads, version_folder(spark, "member_batches_bounded", root), "payloads", partition_by=["phase"])
    return read_table(spark, path).select("role_name", "phase", "batch", "count", "payload")


def role_addresses(membership_sets: DataFrame) -> DataFrame:
    """The address that each role is managed by, the declared one where snapshots differ."""
    declared = F.struct(F.col("snapshot") == "desired", "address")
    return membership_sets.filter(F.col("snapshot").isin("state", "desired")).groupBy("role_name").agg(F.max(declared)["address"].alias("address"))


def apply_membership_changes(spark: SparkSession, root: str) -> DataFrame:
    """The next recorded memberships after the membership diff, as one complete snapshot.

    Unresolved recorded emails are dropped and written as violations.  The snapshot is
    also written with each role's address.
    """
    cat = Catalog(spark, root)
    recorded = reconcile.recorded_members(cat.membership_sets, cat.org_members)
    changes = reconcile.diff_members(cat.membership_sets, cat.org_members)
    nxt = reconcile.apply_member_changes(recorded.filter(F.col("member_id").isNotNull()), changes).select(
        "role_name", "member_id", "with_admin", "email"
    )
    folder = version_folder(spark, "apply_membership_changes", root)
    write_table(reconcile.unresolved_member_emails(cat.membership_sets.filter(F.col("snapshot") == "state"), cat.org_members), folder, "violations")
    addressed = nxt.join(role_addresses(cat.membership_sets), "role_name", "left")
    return read_table(spark, write_table(addressed, folder, "next_state")).select(*nxt.columns)


def teardown_deleted_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Plain-member removals of memberships no longer declared; admins stay."""
    cat = Catalog(spark, root)
    return reconcile.teardown_deleted_memberships(cat.membership_sets, cat.org_members)


def refresh_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Recorded memberships refreshed from each role's latest document."""
    cat = Catalog(spark, root)
    return refresh.refresh_memberships(cat.membership_sets, cat.role_docs)


def reconcile_role_memberships(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring each managed role's current membership to its declared admin and plain sets.

    The current side is each role's latest document; emails resolve through the
    directory.  Writes the changes, the violations (overlaps, unknown emails, null
    admin sets, missing documents), one payload per role and phase, and the next
    recorded state in the columns of ``membership_sets``; returns the changes.
    All tables go under ``folder``, a new version by default.
    """
    cat = Catalog(spark, root)
    resolved, presence, blocked = reconcile.membership_reconcile_rows(cat.membership_sets, cat.org_members, cat.role_docs)
    changes = reconcile.member_changes(resolved, presence, blocked.select("role_name").distinct())
    folder = folder or version_folder(spark, "reconcile_role_memberships", root)
    changes = read_table(spark, write_table(changes, folder, "changes"))
    unknown = resolved.filter(F.col("member_id").isNull()).select(
        F.lit("membership").alias("kind"), "role_name",
        F.when(F.col("__side") == SIDE_STATE, F.lit("current_members")).when(F.col("with_admin"), F.lit("admin_members")).otherwise(F.lit("members")).alias("attribute"),
        F.lit("unknown_email").alias("code"), F.col("email").alias("value"),
    )
    others = blocked.filter(F.col("reason") != "unknown_email").select(
        F.lit("membership").alias("kind"), "role_name", F.lit(None).cast("string").alias("attribute"),
        F.col("reason").alias("code"), F.lit(None).cast("string").alias("value"),
    )
    overlap = validate.validate_member_overlap(cat.membership_sets).select(
        F.lit("membership").alias("kind"), "role_name", F.lit("admin_members").alias("attribute"),
        F.lit("admin_member_overlap").alias("code"), F.col("email").alias("value"),
    )
    write_table(unknown.unionByName(others).unionByName(overlap).distinct(), folder, "violations")
    write_table(batches.member_batches(changes), folder, "payloads", partition_by=["phase"], fmt="json")
    write_table(next_state.next_membership_sets(cat.membership_sets, blocked), folder, "next_state")
    return changes


def next_membership_sets(spark: SparkSession, root: str) -> DataFrame:
    """The recorded memberships after a reconcile, written as the next run's recorded rows."""
    cat = Catalog(spark, root)
    _, _, blocked = reconcile.membership_reconcile_rows(cat.membership_sets, cat.org_members, cat.role_docs)
    nxt = next_state.next_membership_sets(cat.membership_sets, blocked)
    return read_table(spark, write_table(nxt, version_folder(spark, "next_membership_sets", root), "membership_sets"))


def offboard_departed_members(spark: SparkSession, root: str) -> DataFrame:
    """Role memberships of members who left the directory, with the admins that each role keeps.

    Also writes one removal payload per role.
    """
    cat = Catalog(spark, root)
    folder = version_folder(spark, "offboard_departed_members", root)
    departed = departures.departed_members(reshape.flatten_role_members(cat.role_docs), cat.org_members)
    departed = read_table(spark, write_table(departed, folder, "departed"))
    write_table(batches.departure_batches(departed), folder, "payloads", fmt="json")
    return departed
