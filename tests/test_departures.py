"""Members who left the directory."""

from access_ledger.operators import batches, departures, reshape
from tests.frames import at, collect, table


def departed(spark, docs, listed):
    directory = table(spark, "org_members", [dict(pos=i, member_id=m, email=e) for i, (m, e) in enumerate(listed)])
    return departures.departed_members(reshape.flatten_role_members(table(spark, "role_docs", docs)), directory)


def role(role_id, members, minute=1, pos=1, name="same name"):
    return dict(pos=pos, role_id=role_id, name=name, members=members, children=[], fetched_at=at(minute))


def test_only_ids_keep_a_membership(spark):
    docs = [
        role("r", [("gone", "a@x", True), ("gone", "a@x", False), ("here", "b@x", True), ("here", "b@x", True), ("HERE", "b@x", None)], 5),
        role("r", [("older", "c@x", True)], 1, pos=9),  # fetched earlier, arrived later
        role("s", [("gone", None, True), (None, "d@x", True)]),
        role("t", [("here", "b@x", False)]),
        role("u", []),
    ]
    found = departed(spark, docs, [("here", "b@x"), ("here", "b@x"), ("new id", "a@x"), (None, "e@x")])
    assert collect(found, "role_id", "member_id", "with_admin", "admins_left") == [
        ("r", "HERE", False, 1), ("r", "gone", False, 1), ("r", "gone", True, 1), ("s", "gone", True, 0),
    ]
    payloads = batches.departure_batches(found)
    assert collect(payloads, "role_id", "count", "payload") == [("r", 2, '["HERE","gone"]'), ("s", 1, '["gone"]')]


def test_an_empty_directory_leaves_no_admins(spark):
    found = departed(spark, [role("r", [("a", "a@x", True), ("b", "b@x", False)])], [])
    assert collect(found, "member_id", "admins_left") == [("a", 0), ("b", 0)]
    assert departed(spark, [], []).count() == 0
