"""Members who left the organization's directory but still belong to roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def departed_members(memberships: DataFrame, org_members: DataFrame) -> DataFrame:
    """The ``memberships`` whose member id the directory no longer lists, and how many admins their role keeps.

    Only ids decide: an email that is now listed under another id doesn't keep the old one.
    ``admins_left`` counts the role's admins who are still listed; 0 means that nobody can run it.
    """
    listed = org_members.select("member_id").filter("member_id IS NOT NULL").distinct().withColumn("__listed", F.lit(True))
    known = memberships.join(listed, "member_id", "left")
    admins = F.count_if(F.col("with_admin") & F.col("__listed"))
    left = known.groupBy("role_id").agg(F.coalesce(admins, F.lit(0)).alias("admins_left"))
    return known.filter("__listed IS NULL").join(left, "role_id").select(*memberships.columns, "admins_left")
