"""Resources that only got a new address."""

import json
import os

from access_ledger.operators import reconcile, renames
from access_ledger.sources.tables import Catalog
from tests.frames import collect, table


def row(snapshot, kind, address, text=None, **attributes):
    return dict(snapshot=snapshot, kind=kind, address=address, schema_version=1, attributes=text or json.dumps(attributes))


def moves(spark, rows):
    return collect(renames.moved_resources(table(spark, "refactor_snapshots", rows)))


def test_alike_resources_are_paired_in_order_of_address(spark):
    account = lambda snapshot, address, **more: row(snapshot, "service_account", address, name="svc", role_id="r", **more)
    rows = [
        account("state", "b", id="1"), account("state", "a", id="2", credential_key="k"), account("state", "c", id="3"), account("state", "a", id="2", credential_key="k"),
        account("desired", "new.2"), account("desired", "new.1"), account("state", "stays", id="4"), account("desired", "stays"),
    ]
    assert moves(spark, rows) == [("service_account", "a", "new.1"), ("service_account", "b", "new.2")]


def test_content_compares_whatever_its_form(spark):
    rows = [
        row("state", "role", "a", '{"name": "caf\\u00e9", "force_destroy": null, "id": "1"}'), row("desired", "role", "b", '{"name":"café"}'),
        row("state", "role", "c", name="x", force_destroy=True), row("desired", "role", "d", name="x", force_destroy=False),
        row("state", "role", "e", name="Y"), row("desired", "role", "f", name="y"),
        row("state", "role_mapping", "g", id="1", name="computed", role_id="r", aws_role_arn="arn"), row("desired", "role_mapping", "h", role_id="r", aws_role_arn="arn"),
        row("state", "service_account", "i", name="n", role_id="r"), row("desired", "role", "i2", name="n", role_id="r"),
    ]
    assert moves(spark, rows) == [("role", "a", "b"), ("role_mapping", "g", "h")]


def test_broken_rows_are_not_paired_but_hold_their_address(spark):
    rows = [
        row("state", "role", "a", '{"name": "x"'), row("desired", "role", "b", name="x"),
        row("state", "role", "c", name="y"), row("desired", "role", "c", "[1]"), row("desired", "role", "d", name="y"),
        row("state", "role", "e", "7"), row("desired", "role", "f", "7"),
    ]
    assert moves(spark, rows) == [] == moves(spark, [])


def test_a_large_group_is_numbered_by_several_tasks(spark):
    rows = spark.range(5_000).selectExpr("'k' AS kind", "lpad(id, 5, '0') AS address", "CASE WHEN id % 10 = 0 THEN 'rare' ELSE 'hot' END AS content")
    got = renames.numbered(rows, ["kind", "content"], "address")
    assert sorted((r.content, r.nth) for r in got.collect()) == [("hot", i + 1) for i in range(4_500)] + [("rare", i + 1) for i in range(500)]
    assert got.filter("content = 'rare' AND nth != address / 10 + 1").isEmpty()


def test_renamed_resources_need_no_change(spark, data_dir):
    snapshots = Catalog(spark, os.path.join(data_dir, "sf0.001")).refactor_snapshots
    found = renames.moved_resources(snapshots).checkpoint()
    after = renames.rename_recorded(snapshots, found).union(snapshots.filter("snapshot = 'desired'"))
    assert after.count() == snapshots.count()
    planned = {(r.kind, r.address): r.action for r in reconcile.plan_resource_changes(after).collect()}
    pairs = found.collect()
    assert pairs and {planned[r.kind, r.new_address] for r in pairs} == {"noop"}
    assert len({(r.kind, r.old_address) for r in pairs}) == len({(r.kind, r.new_address) for r in pairs}) == len(pairs)
    assert renames.moved_resources(after).isEmpty()  # no deleted resource equals a created one any more
