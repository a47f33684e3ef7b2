"""Request payloads: one JSON document per key and phase, as the service expects them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Payload objects always carry every field, null included, so a consumer sees the same keys.
KEEP_NULLS = {"ignoreNullFields": "false"}

# Payloads of one role that one task forms, about.
PART_PAYLOADS = 1000


def grant_batches(changes: DataFrame) -> DataFrame:
    """One payload per ``(warehouse_id, database_id, role_id, phase)`` with at least one change.

    The payload is a JSON array of ``{roleId, privilege, withGrant}`` ordered by privilege,
    then ``withGrant`` (false first).  A key's changes are bounded by its privilege
    vocabulary, so the array is small whatever the table size.
    """
    key = ["warehouse_id", "database_id", "role_id", "phase"]
    grouped = changes.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("privilege", "with_grant"))).alias("__c"))
    payload = F.transform("__c", lambda c: F.struct(F.col("role_id").alias("roleId"), c["privilege"].alias("privilege"), c["with_grant"].alias("withGrant")))
    return grouped.select(*key, F.size("__c").cast("bigint").alias("count"), F.to_json(payload, KEEP_NULLS).alias("payload"))


def _member_entries(changes: DataFrame, *extra: str) -> DataFrame:
    """The entries of membership payloads: each removal and each addition once."""
    rows = changes.select(*extra, "role_name", "phase", "member_id", "with_admin").filter(F.col("member_id").isNotNull())
    removals = rows.filter(F.col("phase") == 1).withColumn("with_admin", F.lit(None).cast("boolean")).distinct()
    return removals.unionByName(rows.filter(F.col("phase") == 2).distinct())


def _member_payloads(entries: DataFrame, *key: str) -> DataFrame:
    """One payload per ``key``: admins first, then ascending member ids."""
    plain = (~F.coalesce(F.col("with_admin"), F.lit(False))).alias("__plain")
    grouped = entries.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(plain, "member_id", "with_admin"))).alias("__m"))
    payload = F.when(
        F.col("phase") == 1, F.to_json(F.transform("__m", lambda m: m["member_id"]))
    ).otherwise(F.to_json(F.transform("__m", lambda m: F.struct(m["member_id"].alias("memberId"), m["with_admin"].alias("withAdmin"))), KEEP_NULLS))
    return grouped.select(*key, F.size("__m").cast("bigint").alias("count"), payload.alias("payload"))


def member_batches(changes: DataFrame) -> DataFrame:
    """Per-role payloads: removals as ascending member ids, additions as ``{memberId, withAdmin}``.

    Each role and phase has one payload, which one task gathers; for roles of any size see
    :func:`member_batches_bounded`.
    """
    return _member_payloads(_member_entries(changes), "role_name", "phase")


def member_batches_bounded(changes: DataFrame, max_members: int) -> DataFrame:
    """The entries of :func:`member_batches` in payloads of at most ``max_members``, numbered from 1 by ``batch``.

    A large role's entries are first dealt by hash to parts of about :data:`PART_PAYLOADS`
    payloads, so many tasks share them.  Only a part's last payload may be partly filled.
    """
    key, rows = ["role_name", "phase"], _member_entries(changes)
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    parts = F.ceil(F.col("__n") / F.lit(max_members * PART_PAYLOADS))
    dealt = rows.join(sizes, key).withColumn("__part", F.pmod(F.xxhash64("member_id"), parts))
    payloads = F.ceil(F.count(F.lit(1)) / F.lit(max_members))
    before = F.coalesce(F.sum("__payloads").over(Window.partitionBy(*key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = dealt.groupBy(*key, "__part").agg(payloads.alias("__payloads")).select(*key, "__part", before.alias("__before"))
    place = F.row_number().over(Window.partitionBy(*key, "__part").orderBy("member_id", "with_admin")) - 1
    batch = (F.col("__before") + F.floor(place / F.lit(max_members)) + 1).cast("int")
    return _member_payloads(dealt.join(starts, [*key, "__part"]).withColumn("batch", batch), *key, "batch")


def departure_batches(departed: DataFrame) -> DataFrame:
    """One removal payload per role: the ascending ids of ``departed`` members, each once."""
    return _member_payloads(_member_entries(departed.withColumn("phase", F.lit(1)), "role_id"), "role_id", "role_name", "phase")
