"""Jobs about the past: who held what when, what a lookup would have found, and what each export changed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from access_ledger.operators import history, incremental
from access_ledger.plans.outputs import complete_table, read_table, run_folder, write_table
from access_ledger.sources.tables import Catalog
from access_ledger.streaming.runner import table_version


def grant_history(spark: SparkSession, root: str) -> DataFrame:
    """When each role held each privilege, from all fetches of the grant export."""
    return history.grant_history(Catalog(spark, root).grant_listing)


def lookups_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Role and database lookups answered as of the time they were made."""
    cat = Catalog(spark, root)
    return history.lookups_as_of(cat.catalog_requests, cat.role_docs, cat.namespace_listing)


def _month(time: str) -> Column:
    return F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM")


def _in_month(month: str) -> Column:
    """Whether ``fetched_at`` lies in a month; the bounds are constants that reach the scan."""
    start = dt.datetime.strptime(f"{month} +0000", "%Y-%m %z")
    end = (start + dt.timedelta(days=31)).replace(day=1)
    at = [F.timestamp_seconds(F.lit(int(t.timestamp()))) for t in (start, end)]
    return (F.col("fetched_at") >= at[0]) & (F.col("fetched_at") < at[1])


def refresh_changed_keys(spark: SparkSession, root: str, months: int | None = None) -> DataFrame:
    """What each monthly export changed in the refreshed grant sets: a row per address and month.

    The state after every month is written as a complete version, from which the next month
    or a later run continues, so months that are done are not read again.  ``months`` ends the
    run after so many.  If a one-file export or the recorded resources are replaced, it
    starts anew.
    """
    cat = Catalog(spark, root)
    version = " ".join(table_version(spark, root, name) for name in ("grant_sets", "grant_listing"))
    folder = run_folder(spark, "refresh_changed_keys", root, f"{version} by key")  # apart from states by address
    known = sorted(r.month for r in cat.grant_listing.select(_month("fetched_at").alias("month")).distinct().collect())
    addresses = incremental.recorded_addresses(cat.grant_sets)
    state = incremental.unfetched_sets(addresses)
    changes = state.limit(0).withColumn("export_month", F.lit(""))
    for month in known[:months]:
        done = complete_table(spark, f"{folder}/{month}")
        if done is None:
            done = write_table(incremental.apply_export(state, cat.grant_listing.filter(_in_month(month))), f"{folder}/{month}", uuid.uuid4().hex)
        state = read_table(spark, done)
        changes = changes.union(state.filter("changed").withColumn("export_month", F.lit(month)))
    return changes.join(addresses, [*incremental.HASH]).select("address", "export_month", "grant_id", "privileges", "privileges_with_grant")
