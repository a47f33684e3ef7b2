"""Refreshed grant sets kept current export by export, instead of from the whole history each time.

Resources are recorded under long ids that never change, so the state that goes from export
to export holds only a 128-bit hash of each grant key and the key's two sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_ledger.functions.columns import join_ids, null_if_empty
from access_ledger.operators.exports import GRANT_KEY, fetched_sets, grant_rows
from access_ledger.operators.reconcile import pick_one

SETS = ("privileges", "privileges_with_grant")
#: The two halves of a grant key's hash.
HASH = ("key_high", "key_low")


def with_hash(rows: DataFrame) -> DataFrame:
    """``rows`` with the hash of their grant key; a null in the key counts as a value of its own."""
    parts = [part for c in GRANT_KEY for part in (F.col(c).isNull(), F.col(c))]
    return rows.withColumns({name: F.xxhash64(F.lit(i), *parts) for i, name in enumerate(HASH)})


def recorded_addresses(grant_sets: DataFrame) -> DataFrame:
    """The recorded grant resources: ``address``, ``grant_id`` and the hash of the grant key."""
    recorded = pick_one(grant_sets.filter("snapshot = 'state' AND schema_version = 1"), ["address"], GRANT_KEY)
    in_warehouse, in_database = join_ids("warehouse_id", "role_id"), join_ids("warehouse_id", "database_id", "role_id")
    grant_id = F.when(F.col("scope") == "warehouse", in_warehouse).otherwise(in_database).alias("grant_id")
    return with_hash(recorded).select("address", grant_id, *HASH)


def unfetched_sets(addresses: DataFrame) -> DataFrame:
    """The state of the keys of ``addresses`` before any export: the key's hash, two null sets and ``changed``."""
    none = [F.lit(None).cast("array<string>").alias(c) for c in SETS]
    return addresses.select(*HASH).distinct().select(*HASH, *none, F.lit(False).alias("changed"))


def apply_export(state: DataFrame, export: DataFrame) -> DataFrame:
    """The state after one more export, whose fetches are all newer than those before.

    Keys with rows in ``export`` take the sets of their latest fetch there, all others keep
    theirs; ``changed`` tells whether either set differs from before.  Only the new rows are
    aggregated, however long the history is.
    """
    fetches = fetched_sets(with_hash(grant_rows(export)), HASH, "privilege", "with_grant")
    latest = fetches.groupBy(*HASH).agg(F.max_by("grants", "fetched_at").alias("grants"))

    def labels(with_grant: bool):
        held = F.filter("grants", lambda x: x["privilege"].isNotNull() & (x["with_grant"] == with_grant))
        return null_if_empty(F.array_sort(F.transform(held, lambda x: x["privilege"])))

    fetched = latest.select(*HASH, F.struct(*(labels(flag).alias(c) for flag, c in zip((False, True), SETS, strict=True))).alias("fetched"))
    joined = state.drop("changed").join(fetched, [*HASH], "left")
    new = [F.when(F.col("fetched").isNotNull(), F.col(f"fetched.{c}")).otherwise(F.col(c)).alias(c) for c in SETS]
    changed = F.col("fetched").isNotNull() & ~(F.col(f"fetched.{SETS[0]}").eqNullSafe(F.col(SETS[0])) & F.col(f"fetched.{SETS[1]}").eqNullSafe(F.col(SETS[1])))
    return joined.select(*HASH, *new, changed.alias("changed"))
