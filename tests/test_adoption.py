"""Objects that no recorded resource manages."""

import json
import os

from pyspark.sql import functions as F

from access_ledger.jobs import JOBS
from access_ledger.operators import adoption, refresh, resolve
from access_ledger.sources.tables import Catalog
from tests.frames import at, grant_set, listed_grant, table


def resource(kind, address, snapshot="state", version=1, **attributes):
    return dict(snapshot=snapshot, kind=kind, address=address, schema_version=version, attributes=json.dumps(attributes))


def unmanaged(spark, state=(), members=(), grants=()):
    tables = dict(
        warehouse_listing=[dict(pos=1, warehouse_id="w", name="n"), dict(pos=2, warehouse_id="w2", name="n")],
        storage_profiles=[dict(profile_id="p", s3_bucket_name="shared"), dict(profile_id="p2", s3_bucket_name="shared")],
        namespace_listing=[dict(pos=1, warehouse_id="w", database_id="d", namespace=["x"]), dict(pos=1, warehouse_id="w", database_id="d", namespace=["x"])],
        role_docs=[
            dict(pos=1, role_id="r", name="top", children=[("c", "leaf"), ("g", None)], members=[("m", "m@x", False)], fetched_at=at(5)),
            dict(pos=2, role_id="r", name="top", children=[("o", "older")], members=[], fetched_at=at(1)),
            dict(pos=3, role_id="c", name="leaf", children=[], members=[], fetched_at=at(1)),
        ],
        grant_listing=[listed_grant("w", "d", "r", "A", False, 5, role_name="top"), listed_grant("w", "d", "r", "A", False, 1, role_name="older"),
                       listed_grant("w", None, "r", "A", False, 5, scope="warehouse", role_name="top")],
        resource_snapshots=[resource("service_account", "s", "observed", id="acc"), resource("role_mapping", "m", "observed", id="map"), *state],
        membership_sets=list(members), grant_sets=list(grants),
    )
    t = {name: table(spark, name, rows) for name, rows in tables.items()}
    held = adoption.held_objects(*(t[n] for n in ("warehouse_listing", "storage_profiles", "namespace_listing", "role_docs", "grant_listing", "resource_snapshots")))
    managed = adoption.managed_identities(*(t[n] for n in ("resource_snapshots", "membership_sets", "grant_sets", "role_docs", "namespace_listing")))
    return {tuple(r) for r in adoption.plan_catalog_imports(held, managed).collect()}


EVERYTHING = {
    ("warehouse", "w"), ("warehouse", "w2"), ("storage_profile", "shared"), ("database", "w/d"), ("role", "top"), ("role", "leaf"),
    ("role_membership", "top"), ("role_relationship", "top/leaf"), ("service_account", "acc"), ("database_grants", "w/d/top"),
}


def test_an_empty_state_manages_nothing(spark):
    assert unmanaged(spark) == EVERYTHING
    assert unmanaged(spark, [dict(snapshot="state", kind="role", address="a", schema_version=1, attributes='{"name": "top"')]) == EVERYTHING
    assert unmanaged(spark, [resource("role", "a", "desired", name="top"), resource("role", "b", name="TOP")]) == EVERYTHING


def test_each_kind_is_managed_by_its_own_attributes(spark):
    state = [
        resource("warehouse", "a", id="w2", name="w"), resource("storage_profile", "a", id="p", s3_bucket_name="shared"),
        resource("database", "a", id="d", warehouse_id="w"), resource("role", "a", name="top"), resource("service_account", "a", id="acc"),
        resource("role_relationship", "a", parent_role_name="top", child_role_name="leaf"),
    ]
    members = [dict(snapshot="state", address="a", role_name="top", members=[])]
    grants = [grant_set("state", "a", "r", "w", "d", None, None)]
    left = {("warehouse", "w"), ("storage_profile", "shared"), ("role", "leaf")}  # the second profile of the bucket is not managed
    assert unmanaged(spark, state, members, grants) == left
    old = [grant_set("state", "a", None, "w", None, None, None, version=0, role_name="top", database_name="x")]
    assert unmanaged(spark, [*state[:2], resource("database", "a", version=0, warehouse_id="w", name="x"), *state[3:]], members, old) == left


def test_ids_can_be_imported(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    cat = Catalog(spark, root)
    planned = JOBS["plan_catalog_imports"](spark, root)
    requests = planned.select(F.monotonically_increasing_id().alias("request_id"), F.lit("import").alias("action"), "kind", "import_id")
    found = resolve.resolve_import_requests(requests, cat.role_docs, cat.storage_profiles).join(requests, "request_id")
    bad = found.filter("status != 'ok'").select("status", "import_id").collect()
    shared = [r[0] for r in cat.storage_profiles.groupBy("s3_bucket_name").count().filter("count > 1").select("s3_bucket_name").collect()]
    assert planned.count() > 100 and all(r.import_id in shared for r in bad), bad  # a bucket of two profiles is ambiguous


def test_declarations_state_what_the_service_holds(spark):
    tables = dict(
        warehouse_listing=[dict(pos=1, warehouse_id="w", name=" n ", storage_profile_id="p"), dict(pos=2, warehouse_id="v", name="n")],
        storage_profiles=[dict(profile_id=p, region=r, s3_bucket_name=b, role_arn="arn") for p, r, b in [("p", "eu", "b"), ("q", "eu", "two"), ("r", "us", "two")]],
        namespace_listing=[dict(pos=i, warehouse_id="w", database_id="d", namespace=["x", "Y"]) for i in (1, 1, 2)],
        role_docs=[dict(pos=1, role_id="r", name="top", children=[("c", "leaf")], fetched_at=at(5),
                        members=[("2", "b@x", False), ("1", "a@x", None), ("1", "a@x", False), ("3", None, True)])],
        grant_listing=[listed_grant("w", "d", "r", p, g, m, role_name="top") for p, g, m in [("B", False, 5), ("odd label", False, 5), ("B", False, 5), ("OLD", True, 1)]],
        resource_snapshots=[resource("service_account", "s", "observed", id="acc", name="ü", role_id="r", credential_key="k")],
    )
    held = adoption.held_objects(*(table(spark, name, rows) for name, rows in tables.items()))
    nothing = spark.createDataFrame([], "kind string, identity array<string>")
    declared = {(r.kind, r.import_id): r.declaration and json.loads(r.declaration) for r in adoption.declare_existing_catalog(held, nothing).collect()}
    assert declared == {
        ("warehouse", "w"): {"name": " n ", "storage_profile": "p"},
        ("warehouse", "v"): {"name": "n"},
        ("storage_profile", "b"): {"region": "eu", "s3_bucket_name": "b", "role_arn": "arn"},
        ("storage_profile", "two"): None,  # two profiles of one bucket in different regions
        ("database", "w/d"): {"warehouse_id": "w", "name": "x.Y"},
        ("role", "top"): {"name": "top"},
        ("role_relationship", "top/leaf"): {"parent_role_name": "top", "child_role_name": "leaf"},
        ("role_membership", "top"): {"role_name": "top", "admin_members": [], "members": ["a@x", "b@x"]},
        ("service_account", "acc"): {"name": "ü", "role_id": "r"},
        ("database_grants", "w/d/top"): {"warehouse_id": "w", "database_id": "d", "role_id": "r", "privileges": ["B", "odd label"]},
    }


def test_importing_what_is_declared_changes_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    cat, declared = Catalog(spark, root), JOBS["declare_existing_catalog"](spark, root)
    planned = JOBS["plan_catalog_imports"](spark, root)
    assert declared.count() == planned.count() and declared.select("kind", "import_id").exceptAll(planned).count() == 0

    def recorded(kind, schema, **columns):
        values = declared.filter((F.col("kind") == kind) & F.col("declaration").isNotNull()).select("import_id", F.from_json("declaration", schema).alias("d"))
        rows = values.select(F.lit("state").alias("snapshot"), F.col("import_id").alias("address"), *[v.alias(k) for k, v in columns.items()], "d.*")
        assert rows.count() > 0
        return rows

    grants = recorded(
        "database_grants", "warehouse_id string, database_id string, role_id string, privileges array<string>, privileges_with_grant array<string>",
        scope=F.lit("database"), schema_version=F.lit(1), grant_id=F.lit(None).cast("string"),
    )
    grants = refresh.refresh_grant_sets(grants.withColumn("grant_id", F.concat_ws("/", "warehouse_id", "database_id", "role_id")), cat.grant_listing)
    members = recorded("role_membership", "role_name string, admin_members array<string>, members array<string>")
    assert {r.status for r in grants.select("status").distinct().collect()} == {"unchanged"}
    assert {r.status for r in refresh.refresh_memberships(members, cat.role_docs).select("status").distinct().collect()} == {"unchanged"}
