"""Grant sets refreshed month by month equal those refreshed from the whole export."""

import datetime as dt
import os

from access_ledger.jobs import JOBS
from access_ledger.operators import incremental, refresh
from access_ledger.plans.history import refresh_changed_keys
from access_ledger.plans.outputs import complete_table
from access_ledger.sources.tables import Catalog
from tests.frames import collect, grant_set, listed_grant, table


def write(spark, root, sets, listing):
    table(spark, "grant_sets", sets).coalesce(1).write.parquet(f"{root}/grant_sets.parquet")
    table(spark, "grant_listing", listing).coalesce(1).write.parquet(f"{root}/grant_listing.parquet")


def fetched(month, day, *grant, **more):
    return dict(listed_grant(*grant, **more), fetched_at=dt.datetime(2026, month, day))


def test_each_export_reports_what_it_changed(spark, tmp_path):
    root = str(tmp_path)
    sets = [
        grant_set("state", "a", "r", "w", "d", ["OLD"], None), grant_set("state", "twin", "r", "w", "d", None, None), grant_set("state", "house", "r", "w", None, None, None, scope="warehouse"),
        grant_set("state", "never", "r9", "w", "d", ["OLD"], None), grant_set("desired", "new", "r", "w", "d2", ["A"], None), grant_set("state", "v0", None, "w", None, ["A"], None, version=0),
    ]
    listing = [
        fetched(3, 1, "w", "d", "r", "A", False), fetched(3, 31, "w", "d", "r", "B", False), fetched(3, 31, "w", "d", "r", "A", True),
        fetched(4, 1, "w", "d", "r", "B", False), fetched(4, 1, "w", "d", "r", "A", True), fetched(4, 1, "w", "d", "r", "A", True),
        fetched(4, 2, "w", None, "r", "A", False, scope="warehouse"), fetched(4, 2, "w", "d3", "r", "A", False), fetched(6, 1, "w", "d", "r", "A", True),
    ]
    write(spark, root, sets, listing)
    want = [
        ("a", "2026-03", "w/d/r", ["B"], ["A"]), ("a", "2026-06", "w/d/r", None, ["A"]), ("house", "2026-04", "w/r", ["A"], None),
        ("twin", "2026-03", "w/d/r", ["B"], ["A"]), ("twin", "2026-06", "w/d/r", None, ["A"]),
    ]
    assert collect(refresh_changed_keys(spark, root, months=1)) == [r for r in want if r[1] == "2026-03"]
    assert collect(refresh_changed_keys(spark, root)) == want == collect(refresh_changed_keys(spark, root))
    # New part files go on from where the last run stopped.
    table(spark, "grant_listing", [fetched(7, 1, "w", "d", "r", "C", False)]).write.mode("append").parquet(f"{root}/grant_listing.parquet")
    assert collect(refresh_changed_keys(spark, root)) == sorted([*want, *((x, "2026-07", "w/d/r", ["C"], None) for x in ("a", "twin"))], key=lambda r: r[:2])


def test_unfinished_versions_are_passed_over(spark, tmp_path):
    (tmp_path / "half").mkdir()
    assert complete_table(spark, str(tmp_path)) is None and complete_table(spark, str(tmp_path / "none")) is None
    spark.range(1).write.parquet(str(tmp_path / "whole"))
    assert complete_table(spark, str(tmp_path)).endswith("/whole")


def test_the_last_changes_are_what_a_full_refresh_returns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    last = {r.address: (r.grant_id, r.privileges, r.privileges_with_grant) for r in JOBS["refresh_changed_keys"](spark, root).orderBy("export_month").collect()}
    cat = Catalog(spark, root)
    full = refresh.refresh_grant_sets(cat.grant_sets, cat.grant_listing).collect()
    assert last and all(last.get(r.address, (r.grant_id, None, None)) == (r.grant_id, r.privileges, r.privileges_with_grant) for r in full)
    assert {*last} <= {r.address for r in full}


def test_the_state_between_exports_has_a_short_row_per_key(spark):
    """Addresses and ids are long and never change, so they are not written anew with every export."""
    sets = [grant_set("state", address, "r", "w", "d", None, None) for address in ("a", "twin")]
    state = incremental.unfetched_sets(incremental.recorded_addresses(table(spark, "grant_sets", sets)))
    after = incremental.apply_export(state, table(spark, "grant_listing", [fetched(3, 1, "w", "d", "r", "A", False)]))
    assert collect(after, *incremental.SETS, "changed") == [(["A"], None, True)]
    assert {t for c, t in after.dtypes if c not in incremental.SETS} == {"bigint", "boolean"}
