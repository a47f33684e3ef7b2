from access_ledger.operators import batches, exports, reconcile, refresh, reshape, resolve, validate
from tests.frames import at, collect, table

# Made-up directory and role documents for the tests.
DIRECTORY = [
    dict(pos=1, member_id="m1", email="ann@example.com", listed_at=at(0)),
    dict(pos=2, member_id="m2", email="bob@example.com", listed_at=at(0)),
    dict(pos=3, member_id="m3", email="cy@example.com", listed_at=at(0)),
    dict(pos=4, member_id="m1b", email="ann@example.com", listed_at=at(1)),
    dict(pos=4, member_id="m1b", email="ann@example.com", listed_at=at(1)),
]


def ms(snapshot, address, role, admins, members):
    return dict(snapshot=snapshot, address=address, role_name=role, admin_members=admins, members=members)


def test_directory_last_listed_wins(spark):
    d = exports.member_directory(table(spark, "org_members", DIRECTORY))
    assert collect(d) == [("ann@example.com", "m1b", 2), ("bob@example.com", "m2", 1), ("cy@example.com", "m3", 1)]


def test_promotion_is_a_removal_then_an_addition(spark):
    sets = table(spark, "membership_sets", [
        ms("state", "r", "readers", [], ["bob@example.com"]),
        ms("desired", "r", "readers", ["bob@example.com"], []),
    ])
    got = collect(reconcile.diff_members(sets, table(spark, "org_members", DIRECTORY)), "member_id", "with_admin", "action", "phase")
    assert got == [("m2", False, "remove", 1), ("m2", True, "add", 2)]


def test_unknown_email_blocks_a_role_on_both_sides(spark):
    sets = table(spark, "membership_sets", [
        ms("state", "r", "readers", [], ["bob@example.com", "gone@example.com"]),
        ms("desired", "r", "readers", [], ["cy@example.com"]),
        ms("desired", "n", "new_role", [], ["cy@example.com", "Cy@example.com"]),
    ])
    got = collect(reconcile.diff_members(sets, table(spark, "org_members", DIRECTORY)), "role_name", "member_id", "action")
    assert got == [("new_role", "m3", "add")]
    unknown = collect(reconcile.unresolved_member_emails(sets, table(spark, "org_members", DIRECTORY)), "address", "value")
    assert unknown == [("new_role", "Cy@example.com"), ("readers", "gone@example.com")]


def test_role_only_recorded_keeps_its_admins(spark):
    sets = table(spark, "membership_sets", [ms("state", "r", "readers", ["ann@example.com"], ["bob@example.com"])])
    directory = table(spark, "org_members", DIRECTORY)
    changes = reconcile.diff_members(sets, directory)
    assert collect(changes, "member_id", "action") == [("m2", "remove")]
    torn = collect(reconcile.teardown_deleted_memberships(sets, directory), "email", "member_id", "status")
    assert torn == [("bob@example.com", "m2", "remove")]
    everyone = collect(reconcile.teardown_deleted_memberships(sets, directory, include_admins=True), "email", "member_id")
    assert everyone == [("ann@example.com", "m1b"), ("bob@example.com", "m2")]
    recorded = reconcile.recorded_members(sets, directory).filter("member_id is not null")
    assert collect(reconcile.apply_member_changes(recorded, changes), "member_id", "with_admin") == [("m1b", True)]


def test_apply_reaches_the_declared_memberships(spark):
    sets = table(spark, "membership_sets", [
        ms("state", "r", "readers", ["ann@example.com"], ["bob@example.com"]),
        ms("desired", "r", "readers", ["bob@example.com"], ["cy@example.com"]),
    ])
    directory = table(spark, "org_members", DIRECTORY)
    changes = reconcile.diff_members(sets, directory)
    recorded = reconcile.recorded_members(sets, directory).filter("member_id is not null")
    nxt = collect(reconcile.apply_member_changes(recorded, changes), "member_id", "with_admin", "email")
    assert nxt == [("m2", True, "bob@example.com"), ("m3", False, "cy@example.com")]
    payloads = {r["phase"]: r["payload"] for r in batches.member_batches(changes).collect()}
    assert payloads[1] == '["m1b","m2"]'
    assert payloads[2] == '[{"memberId":"m2","withAdmin":true},{"memberId":"m3","withAdmin":false}]'


def test_bounded_member_batches_cover_every_change_once(spark):
    changes = spark.createDataFrame(
        [("big", f"m{i:04d}", i % 3 == 0, None, "add", 2) for i in range(250)],
        "role_name string, member_id string, with_admin boolean, email string, action string, phase int",
    )
    out = batches.member_batches_bounded(changes, 40).collect()
    assert sum(r["count"] for r in out) == 250
    assert len(out) == 7


def test_overlap_and_resolution(spark):
    sets = table(spark, "membership_sets", [
        ms("desired", "r", "readers", ["ann@example.com", " bob@example.com"], ["ann@example.com", "bob@example.com"]),
        ms("desired", "s", "others", None, ["ann@example.com"]),
    ])
    assert collect(validate.validate_member_overlap(sets), "address", "email") == [("r", "ann@example.com")]
    got = collect(resolve.resolve_members(sets, table(spark, "org_members", DIRECTORY)), "address", "email", "with_admin", "status")
    assert (("r", " bob@example.com", True, "unknown_email")) in got
    assert len(got) == 5


def test_refresh_and_reconcile_read_the_latest_document(spark):
    docs = table(spark, "role_docs", [
        dict(pos=1, role_id="id1", name="readers", children=[], members=[("m1b", "ann@example.com", True)], fetched_at=at(10)),
        dict(pos=2, role_id="id1", name="readers", children=[], members=[("m2", "bob@example.com", False)], fetched_at=at(5)),
    ])
    sets = table(spark, "membership_sets", [
        ms("state", "r", "readers", ["ann@example.com"], []),
        ms("desired", "r", "readers", ["ann@example.com"], ["cy@example.com"]),
    ])
    got = refresh.refresh_memberships(sets, docs).collect()[0]
    assert (got["admin_members"], got["members"], got["status"]) == (["ann@example.com"], [], "unchanged")
    changes = reconcile.reconcile_membership_changes(sets, table(spark, "org_members", DIRECTORY), docs)
    assert collect(changes, "member_id", "action") == [("m3", "add")]
    assert collect(reshape.collapse_members(docs), "role_name", "admin_members") == [("readers", ["ann@example.com"])]
