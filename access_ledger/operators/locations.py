"""Where databases keep their files, and which of them are in the wrong place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_ledger.operators.exports import latest_by

DATABASE = ("warehouse_id", "database_id")


def database_locations(namespaces: DataFrame) -> DataFrame:
    """Each database with the location in its latest listed row, without trailing slashes; null if it has none."""
    location = F.regexp_replace(F.col("properties")["location"], r"/+\z", "")
    return latest_by(namespaces.select(*DATABASE, "listed_at", "pos", location.alias("location")), DATABASE, ["location"], ("listed_at", "pos"))


def warehouse_buckets(warehouse_listing: DataFrame, storage_profiles: DataFrame) -> DataFrame:
    """``warehouse_id`` and ``buckets``: those of every storage profile that the warehouse is listed with."""
    buckets = storage_profiles.select(F.col("profile_id").alias("storage_profile_id"), "s3_bucket_name")
    return warehouse_listing.join(buckets, "storage_profile_id").groupBy("warehouse_id").agg(F.collect_set("s3_bucket_name").alias("buckets"))


def nested_locations(databases: DataFrame) -> DataFrame:
    """Each database with every other one at whose location, or below it, its own location lies.

    A location is looked up by each folder that leads to it, so databases are joined on equal
    text and never compared pair by pair.  Many locations share their top folders; adaptive
    execution splits the tasks of that join which these fill.
    """
    located = databases.filter("location IS NOT NULL")
    parts = F.split("location", "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    within = located.select(*DATABASE, "location", F.explode(folders).alias("folder"))
    others = located.select(F.col("warehouse_id").alias("other_warehouse_id"), F.col("database_id").alias("other_database_id"), F.col("location").alias("folder"))
    itself = F.col("warehouse_id").eqNullSafe(F.col("other_warehouse_id")) & F.col("database_id").eqNullSafe(F.col("other_database_id"))
    return within.join(others, "folder").filter(~itself).drop("folder")


def location_findings(databases: DataFrame, buckets: DataFrame) -> DataFrame:
    """One row per database and finding: ``no_location``, ``no_bucket``, ``other_bucket`` or ``overlap``.

    A database without a location has no other finding.  Of two nested databases only the
    inner one overlaps, of two at the same place both do; each other database has its own row.
    """
    at_home = F.exists("buckets", lambda b: F.concat("location", F.lit("/")).startswith(F.concat(F.lit("s3://"), b, F.lit("/"))))
    finding = (
        F.when(F.col("location").isNull(), F.lit("no_location"))
        .when(F.coalesce(F.size("buckets"), F.lit(0)) <= 0, F.lit("no_bucket"))
        .when(~at_home, F.lit("other_bucket"))
    )
    none = F.lit(None).cast("string")
    alone = databases.join(buckets, "warehouse_id", "left").select(
        *DATABASE, finding.alias("finding"), none.alias("other_warehouse_id"), none.alias("other_database_id"), "location"
    ).filter("finding IS NOT NULL")
    return alone.unionByName(nested_locations(databases).withColumn("finding", F.lit("overlap")))
