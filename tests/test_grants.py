import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from access_ledger.operators import batches, exports, reconcile, reshape, validate
from tests.frames import collect, grant_set, listed_grant, table

# The privilege sets of the eight grant cases a catalog user starts from.
BASIC_GRANT_CASES = [
    ("database", ["FUTURE_DROP_TABLE"], None),
    ("database", None, ["MODIFY_DATABASE"]),
    ("database", ["FUTURE_DROP_TABLE"], ["MODIFY_DATABASE"]),
    ("database", ["CREATE_TABLE", "MODIFY_DATABASE"], ["LIST_TABLES"]),
    ("warehouse", ["FUTURE_DROP_TABLE"], None),
    ("warehouse", None, ["FUTURE_MODIFY_DATABASE"]),
    ("warehouse", ["FUTURE_DROP_TABLE"], ["FUTURE_MODIFY_DATABASE"]),
    ("warehouse", ["FUTURE_LIST_TABLES", "MODIFY_WAREHOUSE"], ["FUTURE_MODIFY_DATABASE"]),
]


@pytest.mark.parametrize("scope,plain,with_grant", BASIC_GRANT_CASES)
def test_expand_then_collapse_round_trips(spark, scope, plain, with_grant):
    db = "db1" if scope == "database" else None
    sets = table(spark, "grant_sets", [grant_set("state", "a1", "r1", "w1", db, plain, with_grant, scope=scope)])
    flat = reshape.expand_grants(sets)
    listing = table(spark, "grant_listing", [
        listed_grant(r["warehouse_id"], r["database_id"], r["role_id"], r["privilege"], r["with_grant"], scope=scope)
        for r in flat.collect()
    ])
    out = reshape.collapse_grants(exports.current_grants(listing)).collect()
    assert len(out) == 1
    assert out[0]["privileges"] == (sorted(plain) if plain else None)
    assert out[0]["privileges_with_grant"] == (sorted(with_grant) if with_grant else None)


def test_flag_flip_is_a_revoke_then_a_grant(spark):
    sets = table(spark, "grant_sets", [
        grant_set("state", "a1", "r1", "w1", "d1", ["LIST_TABLES"], None),
        grant_set("desired", "a1", "r1", "w1", "d1", None, ["LIST_TABLES"]),
    ])
    got = collect(reconcile.diff_database_grants(sets), "privilege", "with_grant", "action", "phase")
    assert got == [("LIST_TABLES", False, "revoke", 1), ("LIST_TABLES", True, "grant", 2)]


def test_changed_role_revokes_old_key_and_grants_new_key(spark):
    sets = table(spark, "grant_sets", [
        grant_set("state", "a1", "r1", "w1", "d1", ["CREATE_TABLE"], None),
        grant_set("desired", "a1", "r2", "w1", "d1", ["CREATE_TABLE"], None),
    ])
    got = collect(reconcile.diff_database_grants(sets), "role_id", "action")
    assert got == [("r1", "revoke"), ("r2", "grant")]


def test_null_and_empty_sets_and_null_elements_add_nothing(spark):
    sets = table(spark, "grant_sets", [
        grant_set("state", "a1", "r1", "w1", "d1", None, [], ),
        grant_set("desired", "a1", "r1", "w1", "d1", [None], None),
        grant_set("desired", "a1", "r1", "w1", "d1", [None], None),
    ])
    assert reconcile.diff_database_grants(sets).count() == 0


def test_labels_compare_exactly(spark):
    sets = table(spark, "grant_sets", [
        grant_set("state", "a1", "r1", "w1", "d1", ["LIST_TABLES"], None),
        grant_set("desired", "a1", "r1", "w1", "d1", ["list_tables", " LIST_TABLES"], None),
    ])
    got = collect(reconcile.diff_database_grants(sets), "privilege", "action")
    assert got == [(" LIST_TABLES", "grant"), ("LIST_TABLES", "revoke"), ("list_tables", "grant")]


labels = st.sampled_from(["MODIFY_DATABASE", "LIST_TABLES", "CREATE_TABLE", "x", None])
label_sets = st.one_of(st.none(), st.lists(labels, max_size=4))
resources = st.lists(
    st.tuples(st.sampled_from(["a1", "a2", "a3"]), st.sampled_from(["r1", "r2"]), label_sets, label_sets), max_size=6
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(state=resources, desired=resources)
def test_diff_laws(spark, state, desired):
    rows = [grant_set("state", a, r, "w1", "d1", p, w) for a, r, p, w in state]
    rows += [grant_set("desired", a, r, "w1", "d1", p, w) for a, r, p, w in desired]
    if not rows:
        return
    sets = table(spark, "grant_sets", rows)
    changes = collect(reconcile.diff_database_grants(sets), "role_id", "privilege", "with_grant", "action")

    def expand(side):
        return {(r, x, False) for _, r, p, _ in side for x in (p or []) if x is not None} | {
            (r, x, True) for _, r, _, w in side for x in (w or []) if x is not None
        }

    s, d = expand(state), expand(desired)
    assert changes == sorted([(*k, "revoke") for k in s - d] + [(*k, "grant") for k in d - s])
    revoked = {c[:3] for c in changes if c[3] == "revoke"}
    granted = {c[:3] for c in changes if c[3] == "grant"}
    assert not revoked & granted
    assert (s - revoked) | granted == d
    same = table(spark, "grant_sets", [dict(r, snapshot="desired") for r in rows if r["snapshot"] == "state"] + [r for r in rows if r["snapshot"] == "state"])
    assert reconcile.diff_database_grants(same).count() == 0


def test_current_grants_ignore_late_older_fetches_and_repeats(spark):
    listing = table(spark, "grant_listing", [
        listed_grant("w1", "d1", "r1", "LIST_TABLES", False, minute=10),
        listed_grant("w1", "d1", "r1", "LIST_TABLES", False, minute=10),
        listed_grant("w1", "d1", "r1", "CREATE_TABLE", True, minute=10),
        listed_grant("w1", "d1", "r1", "MODIFY_DATABASE", False, minute=5),
        listed_grant("w1", None, "r1", "MODIFY_WAREHOUSE", False, minute=1, scope="warehouse"),
    ])
    got = collect(exports.current_grants(listing), "scope", "privilege", "with_grant")
    assert got == [("database", "CREATE_TABLE", True), ("database", "LIST_TABLES", False), ("warehouse", "MODIFY_WAREHOUSE", False)]


def test_validate_privileges_reports_every_bad_element(spark):
    sets = table(spark, "grant_sets", [
        grant_set("desired", "a1", "r1", "w1", "d1", ["FUTURE_MANAGE_GRANTS_TABLE", "LIST_TABLES", "list_tables"], [None]),
        grant_set("desired", "a2", "r1", "w1", None, ["anything"], None, scope="warehouse"),
    ])
    got = collect(validate.validate_privileges(sets), "attribute", "position", "value", "code")
    assert got == [
        ("privileges", 1, "FUTURE_MANAGE_GRANTS_TABLE", "not_allowed"),
        ("privileges", 3, "list_tables", "not_allowed"),
        ("privileges_with_grant", 1, None, "null_element"),
    ]


def test_reconcile_sides_apply_and_converge(spark):
    sets = table(spark, "grant_sets", [
        grant_set("state", "keep", "r1", "w1", "d1", ["LIST_TABLES"], None),
        grant_set("desired", "keep", "r1", "w1", "d1", ["LIST_TABLES", "CREATE_TABLE"], None),
        grant_set("state", "gone", "r2", "w1", "d1", ["LIST_TABLES"], None),
        grant_set("desired", "bad", "r3", "w1", "d1", ["NOT_A_PRIVILEGE"], None),
        grant_set("state", "bad", "r3", "w1", "d1", ["LIST_TABLES"], None),
    ])
    listing = table(spark, "grant_listing", [
        listed_grant("w1", "d1", "r1", "LIST_TABLES", False),
        listed_grant("w1", "d1", "r1", "FUTURE_SELECT", False),
        listed_grant("w1", "d1", "r2", "LIST_TABLES", False),
        listed_grant("w1", "d1", "r3", "CREATE_TABLE", False),
        listed_grant("w9", "d9", "r9", "LIST_TABLES", False),
    ])
    key = reconcile.DATABASE_GRANT_KEY
    cur, decl, bad, keys = reconcile.grant_sides(sets, listing, "database", key, reconcile.DATABASE_PRIVILEGES)
    changes = reconcile.grant_changes(cur, decl, bad, key)
    assert collect(changes, "role_id", "privilege", "action") == [
        ("r1", "CREATE_TABLE", "grant"), ("r1", "FUTURE_SELECT", "revoke"), ("r2", "LIST_TABLES", "revoke"),
    ]
    nxt = reconcile.next_grant_state(cur, decl, bad, keys, key)
    assert collect(nxt, "address", "privilege") == [("bad", "CREATE_TABLE"), ("keep", "CREATE_TABLE"), ("keep", "LIST_TABLES")]
    payloads = collect(batches.grant_batches(changes), "role_id", "phase", "count")
    assert payloads == [("r1", 1, 1), ("r1", 2, 1), ("r2", 1, 1)]


def test_teardown_revokes_recorded_sets_of_deleted_addresses(spark):
    sets = table(spark, "grant_sets", [
        grant_set("state", "old", None, "w1", None, ["LIST_TABLES"], ["LIST_TABLES"], version=0, role_name="ops", database_name="sales"),
        grant_set("state", "kept", "r1", "w1", "d1", ["LIST_TABLES"], None),
        grant_set("desired", "kept", "r1", "w1", "d1", None, None),
    ])
    got = collect(reconcile.teardown_deleted_grants(sets), "address", "role_name", "database_name", "privilege", "with_grant", "action")
    assert got == [("old", "ops", "sales", "LIST_TABLES", False, "revoke"), ("old", "ops", "sales", "LIST_TABLES", True, "revoke")]


def test_unmanaged_report_matches_null_database_ids(spark):
    sets = table(spark, "grant_sets", [grant_set("state", "wg", "r1", "w1", None, ["X"], None, scope="warehouse")])
    listing = table(spark, "grant_listing", [
        listed_grant("w1", None, "r1", "X", False, scope="warehouse"),
        listed_grant("w1", None, "r2", "X", False, scope="warehouse"),
    ])
    assert collect(reconcile.unmanaged_grants(listing, sets), "role_id") == [("r2",)]


def test_grants_without_a_role_document_keep_repeated_rows_and_missing_ids(spark):
    rows = [listed_grant("w", "d", role, "LIST_TABLES", False) for role in ("known", "gone", "gone", None)]
    docs = table(spark, "role_docs", [dict(pos=i, role_id="known", name="known") for i in range(2)])
    got = reconcile.grants_without_role_document(table(spark, "grant_listing", rows), docs)
    assert sorted(str(r.role_id) for r in got.collect()) == ["None", "gone", "gone"]
