import json

from access_ledger.operators import reconcile, refresh, resolve, validate
from tests.frames import at, collect, grant_set, table


def res(snapshot, kind, address, attrs, version=1):
    text = attrs if isinstance(attrs, str) else json.dumps(attrs)
    return dict(snapshot=snapshot, kind=kind, address=address, schema_version=version, attributes=text)


def test_change_rules_per_kind(spark):
    # Made-up resources; one declared text is deliberately cut short.
    rows = table(spark, "resource_snapshots", [
        res("state", "warehouse", "w", {"id": "1", "name": "wh", "storage_profile": "p"}),
        res("desired", "warehouse", "w", {"name": "wh2", "storage_profile": "p"}),
        res("state", "database", "d", {"id": "2", "warehouse_id": "w1", "name": "db", "location": "s3://x"}),
        res("desired", "database", "d", {"warehouse_id": "w1", "name": "db2"}),
        res("state", "role", "r", {"id": "3", "name": "ops", "force_destroy": None}),
        res("desired", "role", "r", {"name": "ops2", "force_destroy": True}),
        res("state", "role_mapping", "m", {"id": "4", "name": "computed", "role_id": "r", "aws_role_arn": "a"}),
        res("desired", "role_mapping", "m", {"role_id": "r", "aws_role_arn": "a"}),
        res("desired", "role", "new", {"name": "fresh"}),
        res("state", "role", "old", {"id": "5", "name": "stale"}),
        res("desired", "role", "broken", '{"name": '),
        res("state", "role", "broken", {"id": "6", "name": "b"}),
    ])
    got = collect(reconcile.plan_resource_changes(rows), "address", "action", "changed")
    assert got == [
        ("broken", "invalid", []), ("d", "replace", ["name"]), ("m", "noop", []), ("new", "create", []),
        ("old", "delete", []), ("r", "update", ["force_destroy", "name"]), ("w", "unsupported", ["name"]),
    ]
    nxt = {r["address"]: (r["action"], json.loads(r["attributes"])) for r in reconcile.apply_resource_changes(rows).collect()}
    assert nxt["r"] == ("update", {"id": "3", "name": "ops2", "force_destroy": True})
    assert nxt["d"] == ("replace", {"warehouse_id": "w1", "name": "db2"})
    assert nxt["w"] == ("unsupported", {"id": "1", "name": "wh", "storage_profile": "p"})
    assert nxt["m"][1]["name"] == "computed"
    assert "old" not in nxt and nxt["broken"] == ("invalid", {"id": "6", "name": "b"})


def test_quarantine_reasons_in_order(spark):
    # Attribute texts made up for the test, most of them deliberately broken.
    rows = table(spark, "resource_snapshots", [
        res("state", "role", "a", "not json"),
        res("state", "role", "b", "[1, 2]"),
        res("state", "role", "c", {"name": 5}),
        res("state", "role", "d", {"name": "x", "force_destroy": "yes"}),
        res("state", "gizmo", "e", {"name": "x"}),
        res("state", "role", "f", {"name": "café \"quoted\"", "extra": 1, "force_destroy": None}),
    ])
    got = collect(validate.quarantine_resource_rows(rows), "address", "reason")
    assert got == [("a", "not_json"), ("b", "not_object"), ("c", "bad_type"), ("d", "bad_type"), ("e", "unknown_kind")]


def test_required_attributes(spark):
    rows = table(spark, "resource_snapshots", [
        res("desired", "warehouse", "w", {"name": "", "storage_profile": None}),
        res("desired", "role_relationship", "e", {"parent_role_name": "a"}),
        res("desired", "role", "bad", "{"),
    ])
    sets = table(spark, "grant_sets", [dict(snapshot="desired", address="g", scope="warehouse", schema_version=1, warehouse_id="w")])
    members = table(spark, "membership_sets", [dict(snapshot="desired", address="m", role_name="r", admin_members=None, members=[])])
    got = collect(validate.validate_required(rows, sets, members))
    assert got == [
        ("membership", "m", "admin_members"), ("role_relationship", "e", "child_role_name"),
        ("warehouse", "w", "storage_profile"), ("warehouse_grants", "g", "role_id"),
    ]


def test_refresh_databases_dropped_error_and_drift(spark):
    rows = table(spark, "resource_snapshots", [
        res("state", "database", "same", {"id": "d1", "warehouse_id": "w", "name": "a", "location": "s3://a"}),
        res("state", "database", "moved", {"id": "d2", "warehouse_id": "w", "name": "b", "location": "s3://old"}),
        res("state", "database", "gone", {"id": "d3", "warehouse_id": "w", "name": "c", "location": "s3://c"}),
        res("state", "database", "noloc", {"id": "d4", "warehouse_id": "w", "name": "d", "location": "s3://d"}),
        res("state", "database", "v0", {"warehouse_id": "w", "name": "e", "location": "s3://e"}, version=0),
    ])
    listing = table(spark, "namespace_listing", [
        dict(pos=1, warehouse_id="w", database_id="d1", namespace=["a"], properties={"location": "s3://a"}, listed_at=at(0)),
        dict(pos=2, warehouse_id="w", database_id="d2", namespace=["b"], properties={"location": "s3://new"}, listed_at=at(0)),
        dict(pos=3, warehouse_id="w", database_id="d4", namespace=["d"], properties={"owner": "x"}, listed_at=at(0)),
        dict(pos=4, warehouse_id="w", database_id="d5", namespace=["e"], properties={"location": "s3://e"}, listed_at=at(0)),
    ])
    got = collect(refresh.refresh_databases(rows, listing), "address", "name", "location", "status")
    assert got == [
        ("gone", None, None, "dropped"), ("moved", "b", "s3://new", "drifted"), ("noloc", "d", "s3://d", "error"),
        ("same", "a", "s3://a", "unchanged"), ("v0", "e", "s3://e", "error"),
    ]
    up = collect(resolve.upgrade_databases(rows, listing), "address", "id", "location", "status")
    assert up == [("v0", "d5", "s3://e", "upgraded")]


def test_refresh_service_accounts_and_role_mappings(spark):
    rows = table(spark, "resource_snapshots", [
        res("state", "service_account", "s", {"id": "1", "name": "svc", "role_id": "r", "credential_key": "1"}),
        res("observed", "service_account", "s", {"id": "1", "name": None, "role_id": "r2", "credential_key": "k2"}),
        res("state", "service_account", "lost", {"id": "9", "name": "x", "role_id": "r", "credential_key": "9"}),
        res("state", "role_mapping", "m", {"id": "2", "role_id": "r", "aws_role_arn": "arn:a"}),
        res("observed", "role_mapping", "m", {"id": "2", "name": "n", "role_id": "other", "aws_role_arn": "arn:b"}),
    ])
    sa = collect(refresh.refresh_service_accounts(rows), "address", "name", "role_id", "credential_key", "status")
    assert sa == [("lost", "x", "r", "9", "error"), ("s", "svc", "r2", "k2", "drifted")]
    rm = refresh.refresh_role_mappings(rows).collect()[0]
    assert (rm["name"], rm["role_id"], rm["aws_role_arn"], rm["arn_differs"], rm["status"]) == ("n", "r", "arn:a", True, "unchanged")


def test_duplicate_addresses_count_distinct_rows(spark):
    rows = table(spark, "resource_snapshots", [
        res("state", "role", "r", {"name": "a"}), res("state", "role", "r", {"name": "a"}), res("state", "role", "r", {"name": "b"}),
    ])
    empty_g = table(spark, "grant_sets", [])
    empty_m = table(spark, "membership_sets", [])
    assert collect(validate.duplicate_addresses(empty_g, empty_m, rows)) == [("resource_snapshots", "state", "role", "r", 2)]


def test_rows_that_differ_in_where_a_null_is_are_counted_apart(spark):
    rows = [grant_set("state", "g", "r", "w", None, ["A", None], None), grant_set("state", "g", None, "w", "r", ["A", None], None),
            grant_set("state", "g", "r", "w", None, ["A"], None), grant_set("state", "g", "r", "w", None, ["A"], None)]
    members, resources = table(spark, "membership_sets", []), table(spark, "resource_snapshots", [])
    found = validate.duplicate_addresses(table(spark, "grant_sets", rows), members, resources)
    assert collect(found) == [("grant_sets", "state", "database", "g", 3)]


def test_validators_shuffle_findings_not_whole_rows(spark):
    grants, members, resources = (table(spark, name, []) for name in ("grant_sets", "membership_sets", "resource_snapshots"))
    for found in (validate.validate_privileges(grants), validate.validate_required(resources, grants, members)):
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("HashAggregate") + plan.count("SortAggregate") == 2  # the two halves of one
