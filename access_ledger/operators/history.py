"""What the service had said by a given time: periods of grants, and lookups as of a request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from access_ledger.operators.exports import GRANT_KEY, fetched_sets, grant_rows


def grant_history(grant_listing: DataFrame) -> DataFrame:
    """When each role held each privilege: one row per unbroken run of fetches that list it.

    All rows of a grant key with one ``fetched_at`` are one complete fetch.  A period begins
    with the run's first fetch (``valid_from``) and ends with the key's next fetch after the
    run, which no longer lists the privilege; ``valid_to`` is null while it is still held.
    Repeated and late rows change nothing, as fetches are ordered by their time.

    The grants of a fetch stay together in one row until its neighbours in time are known, so
    the long ids of a key are sent once per fetch, not with every privilege.
    """
    held = [*GRANT_KEY, "privilege", "with_grant"]
    fetches = fetched_sets(grant_rows(grant_listing), GRANT_KEY, "privilege", "with_grant")
    in_turn = Window.partitionBy(*GRANT_KEY).orderBy("fetched_at")
    listed = fetches.select(
        "*", F.lag("fetched_at").over(in_turn).alias("before"), F.lead("fetched_at").over(in_turn).alias("after")
    ).select(*GRANT_KEY, "fetched_at", "before", "after", F.inline("grants"))
    own = Window.partitionBy(*held).orderBy("fetched_at")
    last_listed = F.lag("fetched_at").over(own)
    begins = (last_listed.isNull() | (last_listed != F.col("before"))).cast("int")
    runs = listed.withColumn("begins", begins).withColumn("run", F.sum("begins").over(own))
    periods = runs.groupBy(*held, "run").agg(F.min("fetched_at").alias("valid_from"), F.max(F.struct("fetched_at", "after")).alias("end"))
    return periods.select(*held, "valid_from", F.col("end.after").alias("valid_to"))


def latest_before(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """For each request the newest fact with its ``key`` that is not later than it.

    ``requests`` has ``request_id``, ``key`` and ``at``; ``facts`` has ``key``, ``at``,
    ``pos`` (the highest wins among equal times) and ``value``.  Returns ``request_id``,
    ``found`` (a struct of the fact, or null) and ``known``, whether the key has any fact.

    Requests and facts are merged in order of time, hour by hour.  Only the newest fact of
    each hour is carried on to later ones, so a busy key is spread over its hours, and no
    request is paired with all facts of its key.
    """
    asked = requests.select("key", "at", F.lit(True).alias("asks"), "request_id", F.lit(None).cast("long").alias("pos"), F.lit(None).cast("string").alias("value"))
    events = facts.select("key", "at", F.lit(False).alias("asks"), F.lit(None).cast("long").alias("request_id"), "pos", "value").union(asked)
    events = events.withColumn("hour", F.date_trunc("hour", "at"))
    fact = F.when(~F.col("asks"), F.struct("at", "pos", "value"))
    hours = events.groupBy("key", "hour").agg(F.max(fact).alias("newest"))
    earlier = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        "key", "hour", F.last("newest", ignorenulls=True).over(earlier).alias("carried"),
        F.max("newest").over(Window.partitionBy("key")).isNotNull().alias("known"),
    )
    so_far = Window.partitionBy("key", "hour").orderBy("at", "asks", "pos").rowsBetween(Window.unboundedPreceding, 0)
    answered = events.withColumn("found", F.last(fact, ignorenulls=True).over(so_far)).filter("asks")
    return answered.join(carried, ["key", "hour"]).select("request_id", F.coalesce("found", "carried").alias("found"), "known")


def _key(kind: str, warehouse, by: str, text) -> Column:
    """What a lookup asks for; one that lacks a part asks for nothing."""
    by = F.when(warehouse.isNotNull() & text.isNotNull(), F.lit(by)).otherwise(F.lit("nothing"))
    return F.struct(F.lit(kind).alias("kind"), F.coalesce(warehouse, F.lit("")).alias("warehouse"), by.alias("by"), F.coalesce(text, F.lit("")).alias("text"))


def lookups_as_of(catalog_requests: DataFrame, role_docs: DataFrame, namespace_listing: DataFrame) -> DataFrame:
    """Role and database lookups answered from what the service had last reported at ``requested_at``.

    Roles are found by name; databases in their warehouse by id, or without an id by their
    one-level name.  ``status`` is ``found``, ``not_yet`` if all that matches was reported
    later, or ``not_found``.
    """
    everywhere, col = F.lit(""), F.col
    roles = role_docs.filter("name IS NOT NULL").select(_key("role", everywhere, "name", col("name")).alias("key"), col("fetched_at").alias("at"), "pos", col("role_id").alias("value"))
    listed = namespace_listing.filter("warehouse_id IS NOT NULL").select("warehouse_id", "database_id", "namespace", col("listed_at").alias("at"), "pos", col("database_id").alias("value"))
    by_id = listed.filter("database_id IS NOT NULL").select(_key("database", col("warehouse_id"), "id", col("database_id")).alias("key"), "at", "pos", "value")
    by_name = listed.filter("size(namespace) = 1 AND namespace[0] IS NOT NULL").select(_key("database", col("warehouse_id"), "name", col("namespace")[0]).alias("key"), "at", "pos", "value")
    asked = catalog_requests.filter("action = 'lookup' AND kind IN ('role', 'database')")
    key = (
        F.when(col("kind") == "role", _key("role", everywhere, "name", col("name")))
        .when(col("id").isNotNull(), _key("database", col("warehouse_id"), "id", col("id")))
        .otherwise(_key("database", col("warehouse_id"), "name", col("name")))
    )
    answers = latest_before(asked.select("request_id", key.alias("key"), col("requested_at").alias("at")), roles.union(by_id).union(by_name))
    status = F.when(col("found").isNotNull(), "found").when(col("known"), "not_yet").otherwise("not_found")
    return asked.select("request_id", "kind").join(answers, "request_id").select(
        "request_id", "kind", col("found.value").alias("found_id"), col("found.at").alias("as_of"), status.alias("status")
    )
