"""Storage profiles reconciled in one go: refresh, change plan and trust policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_ledger.functions.attributes import CHANGE_RULES, KIND_ATTRIBUTES
from access_ledger.operators.reconcile import parsed_resources
from access_ledger.operators.render import trust_policy

KIND = "storage_profile"


def plan_storage_profiles(resource_snapshots: DataFrame, refreshed: DataFrame, organization_id: str, trusted_account: str, signer_role_prefix: str) -> DataFrame:
    """What to do about each recorded or declared profile, its refreshed values and the trust policy of its bucket.

    ``refreshed`` is what ``refresh_storage_profiles`` returns.  ``action`` is ``invalid``
    for attributes that are not a JSON object, ``error`` for a recorded profile that the
    service doesn't list, ``create``, ``delete``, ``unsupported`` where declared values differ
    from the refreshed ones (a profile can't be updated; ``changed`` names them), or ``noop``.
    """
    fields = [a for a in KIND_ATTRIBUTES[KIND] if a != "id"]
    rows = parsed_resources(resource_snapshots.filter(F.col("kind") == KIND)).select("address", "snapshot", F.struct("invalid", *fields).alias("row"))
    sides = rows.groupBy("address").agg(*(F.max(F.when(F.col("snapshot") == s, F.col("row"))).alias(s) for s in ("state", "desired")))
    both = sides.join(refreshed, "address", "left")
    broken = {side: F.coalesce(F.col(f"{side}.invalid"), F.lit(False)) for side in ("state", "desired")}
    differs = F.array_sort(F.array_compact(F.array(*(F.when(~F.col(a).eqNullSafe(F.col(f"desired.{a}")), F.lit(a)) for a in CHANGE_RULES[KIND]))))
    action = (
        F.when(broken["state"] | broken["desired"], "invalid").when(F.col("status") == "error", "error").when(F.col("state").isNull(), "create")
        .when(F.col("desired").isNull(), "delete").when(F.size(differs) > 0, "unsupported").otherwise("noop")
    )
    bucket = F.when(F.col("desired").isNotNull() & ~broken["desired"], F.col("desired.s3_bucket_name")).otherwise(F.col("s3_bucket_name"))
    return both.select(
        "address", action.alias("action"), F.when(action == "unsupported", differs).otherwise(F.array().cast("array<string>")).alias("changed"),
        "status", "id", *fields, bucket.alias("bucket"),
        F.when(bucket.isNotNull(), trust_policy(organization_id, trusted_account, signer_role_prefix)).alias("trust_policy"),
    )


def refreshed_profile_state(resource_snapshots: DataFrame, refreshed: DataFrame) -> DataFrame:
    """The recorded profiles with their refreshed values, in the columns of ``resource_snapshots``.

    Rows that don't parse and profiles that could not be refreshed stay as they were recorded.
    """
    known = refreshed.filter("status != 'error'").select("address", F.to_json(F.struct(*KIND_ATTRIBUTES[KIND])).alias("new"))
    recorded = resource_snapshots.filter((F.col("snapshot") == "state") & (F.col("kind") == KIND)).distinct()
    return recorded.join(known, "address", "left").withColumn("attributes", F.coalesce("new", "attributes")).select(*resource_snapshots.columns).distinct()
