"""Edge cases of the reconciliation rules, one small table each."""

import json

from access_ledger.operators import reconcile, refresh, reshape, validate
from tests.frames import at, collect, table


def test_keyed_difference_keeps_duplicates_of_the_left_side(spark):
    a = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    assert collect(reconcile.keyed_difference(a, spark.createDataFrame([("b",)], "k string"), ["k"])) == [("a",), ("a",)]
    aa = spark.createDataFrame([("a",), ("a",)], "k string")
    assert reconcile.keyed_difference(aa, spark.createDataFrame([("a",)], "k string"), ["k"]).count() == 0
    both = reconcile.keyed_intersection(a, spark.createDataFrame([("a",), ("a",)], "k string"), ["k"])
    assert collect(both) == [("a",), ("a",)]


def edge(snapshot, address, parent, child):
    return dict(snapshot=snapshot, kind="role_relationship", address=address, schema_version=1,
                attributes=json.dumps({"parent_role_name": parent, "child_role_name": child}))


def test_only_direct_children_confirm_an_edge(spark):
    docs = table(spark, "role_docs", [
        dict(pos=1, role_id="1", name="a", children=[("2", "b")], members=[], fetched_at=at(0)),
        dict(pos=2, role_id="2", name="b", children=[("3", "c")], members=[], fetched_at=at(0)),
    ])
    rows = table(spark, "resource_snapshots", [edge("state", "e1", "a", "c"), edge("state", "e2", "a", "b"), edge("state", "e3", "x", "b")])
    got = collect(validate.check_role_edges(rows, docs), "address", "status")
    assert got == [("e1", "edge_missing"), ("e2", "ok"), ("e3", "parent_missing")]


def test_edge_reconcile_refreshes_recorded_edges(spark):
    docs = table(spark, "role_docs", [dict(pos=1, role_id="1", name="a", children=[("2", "b")], members=[], fetched_at=at(0))])
    rows = table(spark, "resource_snapshots", [
        edge("state", "e1", "a", "b"), edge("state", "e2", "a", "c"), edge("state", "e3", "ghost", "b"),
        edge("desired", "e1", "a", "b"), edge("desired", "e4", "a", "d"),
    ])
    changes, errors = reconcile.edge_reconcile(rows, docs)
    assert collect(changes) == [("a", "d", "add", 2)]
    assert collect(errors) == [("ghost", "b")]


def test_role_without_members_gives_two_empty_sets(spark):
    docs = table(spark, "role_docs", [dict(pos=1, role_id="1", name="quiet", children=[], members=[], fetched_at=at(0))])
    assert collect(reshape.collapse_members(docs)) == [("quiet", "1", [], [])]


def test_missing_warehouse_is_an_error_and_keeps_recorded_values(spark):
    rows = table(spark, "resource_snapshots", [
        dict(snapshot="state", kind="warehouse", address="w", schema_version=1, attributes=json.dumps({"id": "w9", "name": "old", "storage_profile": "p"})),
        dict(snapshot="state", kind="warehouse", address="v", schema_version=1, attributes=json.dumps({"id": "w1", "name": "kept", "storage_profile": "p"})),
    ])
    listing = table(spark, "warehouse_listing", [dict(pos=1, warehouse_id="w1", name="", storage_profile_id=None, organization_id="o")])
    got = collect(refresh.refresh_warehouses(rows, listing), "address", "name", "storage_profile", "status")
    assert got == [("v", "", None, "drifted"), ("w", "old", "p", "error")]


def test_conflicting_rows_of_one_address_are_an_error(spark):
    rows = table(spark, "resource_snapshots", [
        dict(snapshot="state", kind="storage_profile", address="p", schema_version=1, attributes=json.dumps({"id": "1", "region": "a"})),
        dict(snapshot="state", kind="storage_profile", address="p", schema_version=1, attributes=json.dumps({"id": "1", "region": "b"})),
    ])
    profiles = table(spark, "storage_profiles", [dict(profile_id="1", region="a", s3_bucket_name="b", role_arn="r", organization_id="o")])
    assert collect(refresh.refresh_storage_profiles(rows, profiles), "status") == [("error",)]
