"""Current views of the service exports: latest documents, current grants, the directory.

Exports are re-fetched, so a key can appear in several fetches, some of them late
arrivals carrying an older ``fetched_at``.  These views pick, per key, what the service
said last, so repeated and late rows never override newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRANT_KEY = ("scope", "warehouse_id", "database_id", "role_id")


def latest_by(df: DataFrame, keys, columns=None, order=("fetched_at", "pos")) -> DataFrame:
    """One row per ``keys``: ``columns`` (all by default) of the row with the greatest ``order`` tuple.

    Only those columns are read and shuffled.

    ``max_by`` is an ordinary aggregate, so Spark combines partial results map-side
    and a hot key never gathers its rows in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in columns or df.columns if c not in keys]
    picked = F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("__row")).select(*keys, "__row.*")


def latest_role_docs(role_docs: DataFrame, by: str = "role_id", columns=None) -> DataFrame:
    """``columns`` of each role's latest fetched document, keyed by ``role_id`` or by ``name``."""
    return latest_by(role_docs.filter(F.col(by).isNotNull()), by, columns)


def grant_rows(grant_listing: DataFrame) -> DataFrame:
    """The grant export with the role struct flattened."""
    return grant_listing.select(
        "scope", "warehouse_id", "database_id",
        F.col("role.id").alias("role_id"), F.col("role.name").alias("role_name"),
        "privilege", F.col("withGrant").alias("with_grant"), "fetched_at",
    )


def fetched_sets(rows: DataFrame, key, *columns: str) -> DataFrame:
    """One row per ``key`` and ``fetched_at``, with the distinct ``columns`` of its rows as the array ``grants``."""
    return rows.groupBy(*key, "fetched_at").agg(F.collect_set(F.struct(*columns)).alias("grants"))


def current_grants(grant_listing: DataFrame, scope: str | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Distinct grants of each key's latest fetch.

    Key: ``(scope, warehouse_id, database_id, role_id)``, nulls matching nulls.  Rows are
    first gathered into one row per fetch of a key, with its set of grants.  That combines
    map-side, so repeated exports of a hot key collapse before they are shuffled, and the
    long ids are sent once per fetch, not with every privilege.  A window on
    the key then keeps the latest fetch, whose grants are unpacked where they are.  With ``scope`` the
    export is first restricted to that scope and the window is partitioned by the rest of
    the key, ``(warehouse_id, database_id, role_id)``, which a later join on those
    columns reuses.  ``keys`` (with ``scope``) restricts the export to those keys first,
    nulls matching nulls; keys are independent, so the result for them is unchanged and
    unmanaged keys never reach the shuffles.
    Columns: the key, ``role_name`` (greatest), ``privilege``, ``with_grant``, ``fetched_at``.
    """
    rows = grant_rows(grant_listing)
    key = list(GRANT_KEY)
    if scope is not None:
        rows = rows.filter(F.col("scope") == scope)
        key = [c for c in GRANT_KEY if c != "scope"]
        if keys is not None:
            join_key = [c for c in key if c in keys.columns]
            wanted = keys.select(*join_key).distinct()
            cond = None
            for c in join_key:
                e = rows[c].eqNullSafe(wanted[c])
                cond = e if cond is None else cond & e
            rows = rows.join(wanted, cond, "left_semi")
    fetches = fetched_sets(rows, key, "privilege", "with_grant", "role_name")
    latest = fetches.withColumn("__last", F.max("fetched_at").over(Window.partitionBy(*key))).filter(F.col("fetched_at") == F.col("__last"))
    latest = latest.select(*key, "fetched_at", F.inline("grants"))
    current = latest.groupBy(*key, "privilege", "with_grant").agg(
        F.max("role_name").alias("role_name"), F.max("fetched_at").alias("fetched_at")
    )
    extra = [F.lit(scope).alias("scope")] if scope is not None else []
    return current.select(*extra, "*").select(*GRANT_KEY, "role_name", "privilege", "with_grant", "fetched_at")


def member_directory(org_members: DataFrame) -> DataFrame:
    """Email to member id; the id listed last (highest ``pos``) wins.

    Columns: ``email``, ``member_id``, ``ids`` (distinct ids listed for the email).
    Emails match exactly: case, spaces and Unicode form are kept.
    """
    rows = org_members.filter(F.col("email").isNotNull())
    return rows.groupBy("email").agg(
        F.max_by("member_id", F.struct("pos", "member_id")).alias("member_id"),
        F.count_distinct("member_id").alias("ids"),
    )


def directory_lookup(org_members: DataFrame) -> DataFrame:
    """``email -> member_id`` only, for joins."""
    return member_directory(org_members).select("email", "member_id")


def database_names(namespace_listing: DataFrame) -> DataFrame:
    """Distinct ``(warehouse_id, database_id, name, location)`` of the namespace listing.

    ``name`` is the namespace joined by dots; ``single_name`` is the only element of a
    one-level namespace (null otherwise), the form names are resolved against.
    """
    return namespace_listing.select(
        "warehouse_id", "database_id",
        F.array_join("namespace", ".").alias("name"),
        F.when(F.size("namespace") == 1, F.col("namespace")[0]).alias("single_name"),
        F.col("properties").getItem("location").alias("location"),
    ).distinct()


def ids_by_name(df: DataFrame, keys, id_col: str, out: str) -> DataFrame:
    """For each name key, the id when exactly one distinct id carries it.

    Columns: ``keys``, ``out`` (null when ambiguous) and ``out + '_count'`` (1, or 2 for
    "several").  ``min`` and ``max`` in one aggregation tell one id from several without
    a distinct count.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg = df.filter(F.col(id_col).isNotNull()).groupBy(*keys).agg(F.min(id_col).alias("__lo"), F.max(id_col).alias("__hi"))
    one = F.col("__lo") == F.col("__hi")
    return agg.select(*keys, F.when(one, F.col("__lo")).alias(out), F.when(one, F.lit(1)).otherwise(F.lit(2)).cast("long").alias(f"{out}_count"))
