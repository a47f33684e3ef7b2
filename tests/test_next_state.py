"""The recorded state after a reconcile can be the next run's input."""

import os

import pytest

from access_ledger.jobs import JOBS
from access_ledger.operators import next_state, reconcile
from access_ledger.plans import outputs
from access_ledger.sources.tables import Catalog
from tests.frames import grant_set, listed_grant, table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_grant_resources_are_recorded_whole(spark):
    sets = table(spark, "grant_sets", [
        grant_set("desired", "changed", "r", "w", "d", ["LIST_TABLES", "CREATE_TABLE", "LIST_TABLES"], []),
        grant_set("state", "changed", "r", "w", "d", ["MODIFY_DATABASE"], None),
        grant_set("desired", "empty", "r", "w", "d2", None, []),
        grant_set("desired", "bad", "r9", "w", "d3", ["NO_SUCH_LABEL"], None),
        grant_set("state", "bad", "r", "w", "d3", ["CREATE_TABLE"], None),
        grant_set("desired", "bad and new", "r", "w", "d4", [None], None),
        grant_set("state", "deleted", "r", "w", "d5", ["CREATE_TABLE"], None),
        grant_set("state", "old", None, "w", None, ["B", "A"], None, version=0, role_name="nobody", database_name="none"),
        grant_set("desired", "house", "r", "w", None, ["ANY_LABEL"], None, scope="warehouse"),
    ])
    listing = table(spark, "grant_listing", [listed_grant("w", "d3", "r", "LIST_TABLES", True)])
    nxt = next_state.next_grant_sets(sets, listing, table(spark, "role_docs", []), table(spark, "namespace_listing", []))
    assert nxt.columns == sets.columns
    known = spark.createDataFrame([("bad", "LIST_TABLES", True), ("changed", "OTHER", False)], "address string, privilege string, with_grant boolean")
    given = next_state.next_grant_sets(sets, listing.limit(0), table(spark, "role_docs", []), table(spark, "namespace_listing", []), known)
    assert sorted(map(repr, given.collect())) == sorted(map(repr, nxt.collect()))
    got = {r["address"]: (r["schema_version"], r["grant_id"], r["role_name"], r["privileges"], r["privileges_with_grant"]) for r in nxt.collect()}
    assert got == {
        "changed": (1, "w/d/r", None, ["CREATE_TABLE", "LIST_TABLES"], None),
        "empty": (1, "w/d2/r", None, None, None),
        "bad": (1, "w/d3/r", None, None, ["LIST_TABLES"]),
        "old": (0, None, "nobody", ["A", "B"], None),
        "house": (1, "w/r", None, ["ANY_LABEL"], None),
    }


def test_blocked_roles_keep_their_recorded_members(spark):
    row = lambda snapshot, address, role, admins, members: dict(snapshot=snapshot, address=address, role_name=role, admin_members=admins, members=members)
    sets = table(spark, "membership_sets", [
        row("state", "a", "free", ["x@x"], []), row("desired", "a", "free", None, ["z@x", "y@x", "z@x", None]),
        row("state", "b", "held", ["x@x"], ["y@x"]), row("desired", "b", "held", [], []),
        row("desired", "c", "held", [], []), row("state", "d", "gone", [], ["y@x"]),
    ])
    nxt = next_state.next_membership_sets(sets, spark.createDataFrame([("held",)], "role_name string"))
    assert nxt.columns == sets.columns
    assert sorted(tuple(r)[1:] for r in nxt.collect()) == [("a", "free", [], ["y@x", "z@x"]), ("b", "held", ["x@x"], ["y@x"])]


def test_next_state_leaves_nothing_to_change(spark, root):
    cat = Catalog(spark, root)
    nxt = JOBS["next_grant_sets"](spark, root)
    assert nxt.count() == nxt.select("address").distinct().count()
    bad = [reconcile.has_bad_privilege(c, reconcile.DATABASE_PRIVILEGES) for c in ("privileges", "privileges_with_grant")]
    desired = cat.grant_sets.filter("snapshot = 'desired'")
    valid = desired.join(desired.filter((bad[0] | bad[1]) & (desired["scope"] == "database")), "address", "left_anti")
    again = nxt.join(valid, "address", "left_semi").unionByName(valid)
    assert valid.count() and reconcile.diff_database_grants(again).isEmpty() and reconcile.diff_warehouse_grants(again).isEmpty()
    assert valid.join(nxt, "address", "left_anti").isEmpty()


def test_edges_below_an_unread_parent_stay_recorded(spark):
    edge = lambda snapshot, address, parent: dict(
        snapshot=snapshot, kind="role_relationship", address=address, schema_version=1,
        attributes=f'{{"parent_role_name": "{parent}", "child_role_name": "c"}}',
    )
    rows = table(spark, "resource_snapshots", [edge("state", "a", "ghost"), edge("state", "b", "known"), edge("desired", "d", "new"), edge("state", "d", "ghost")])
    unread = spark.createDataFrame([("ghost", "c")], "parent_role_name string, child_role_name string")
    assert sorted(map(tuple, next_state.next_role_edges(rows, unread).collect())) == [("a", "ghost", "c"), ("d", "new", "c")]


def test_adopted_grants_join_the_recorded_state(spark, root):
    adopted = {r.grant_id for r in JOBS["import_database_grants"](spark, root).filter("status = 'ok'").collect()}
    folder = os.path.join(outputs.run_folder(spark, "import_database_grants", root), "versions")
    after = spark.read.parquet(os.path.join(folder, max(os.listdir(folder)), "grant_sets"))
    recorded = Catalog(spark, root).grant_sets.filter("snapshot = 'state'")
    assert adopted and after.columns == recorded.columns
    assert {r.address for r in after.select("address").collect()} == adopted | {r.address for r in recorded.select("address").collect()}
