"""Who held what when, and lookups as of the time they were made."""

import random

import pytest
from pyspark.sql import functions as F

from access_ledger.operators import exports, history
from tests.frames import at, collect, listed_grant, table


def periods(spark, rows):
    got = history.grant_history(table(spark, "grant_listing", rows))
    return sorted((r.role_id, r.privilege, r.with_grant, r.valid_from, r.valid_to) for r in got.collect())


def test_a_period_ends_with_the_first_fetch_that_lacks_the_privilege(spark):
    grant = lambda minute, privilege, option=False: listed_grant("w", "d", "r", privilege, option, minute)
    rows = [grant(0, "A"), grant(0, "B"), grant(10, "A"), grant(20, "B"), grant(30, "A"), grant(30, "B"), grant(30, "B", True), grant(40, "B")]
    want = [
        ("r", "A", False, at(0), at(20)), ("r", "A", False, at(30), at(40)),
        ("r", "B", False, at(0), at(10)), ("r", "B", False, at(20), None), ("r", "B", True, at(30), at(40)),
    ]
    assert periods(spark, rows) == want
    random.Random(1).shuffle(rows)
    assert periods(spark, rows + rows[:4]) == want  # late and repeated rows change nothing


def test_keys_without_a_database_are_kept_apart(spark):
    rows = [
        listed_grant("w", None, "r", "A", False, 0, scope="warehouse"), listed_grant("w", None, "r", "B", False, 5, scope="warehouse"),
        listed_grant("w", "d", "r", "A", False, 3), listed_grant("w", None, "s", "A", False, 4, scope="warehouse"),
    ]
    assert periods(spark, rows) == [("r", "A", False, at(0), at(5)), ("r", "A", False, at(3), None), ("r", "B", False, at(5), None), ("s", "A", False, at(4), None)]
    assert periods(spark, []) == []


def test_open_periods_are_the_current_grants_and_none_touch(spark):
    rng = random.Random(4)
    rows = [
        listed_grant(f"w{rng.randrange(2)}", rng.choice([None, "d"]), "hot" if rng.random() < 0.7 else "r", rng.choice("ABC"), rng.random() < 0.3, rng.randrange(12))
        for _ in range(400)
    ]
    listing = table(spark, "grant_listing", rows)
    got = history.grant_history(listing)
    held = [*exports.GRANT_KEY, "privilege", "with_grant"]
    same = lambda r: tuple(str(r[c]) for c in held)
    assert sorted(map(same, got.filter("valid_to IS NULL").collect())) == sorted(map(same, exports.current_grants(listing).collect()))
    by_grant = {}
    for r in got.collect():
        by_grant.setdefault(same(r), []).append((r.valid_from, r.valid_to))
    for found in by_grant.values():
        found.sort()
        assert all(end is not None and end < start for (_, end), (start, _) in zip(found, found[1:]))


def test_lookups_see_only_what_had_been_reported(spark):
    docs = table(spark, "role_docs", [
        dict(pos=1, role_id="old", name="n", fetched_at=at(0)), dict(pos=3, role_id="tie", name="n", fetched_at=at(90)),
        dict(pos=2, role_id="lower", name="n", fetched_at=at(90)), dict(pos=4, role_id="late", name="later", fetched_at=at(500)),
    ])
    listing = table(spark, "namespace_listing", [
        dict(pos=1, warehouse_id="w", database_id="d1", namespace=["x"], listed_at=at(5)),
        dict(pos=2, warehouse_id="w", database_id="d2", namespace=["x"], listed_at=at(6)),
        dict(pos=3, warehouse_id="w", database_id="d3", namespace=["x", "y"], listed_at=at(7)),
        dict(pos=4, warehouse_id="v", database_id="d4", namespace=["x"], listed_at=at(7)),
    ])
    ask = lambda i, minute, **what: dict(request_id=i, action="lookup", requested_at=at(minute), **what)
    requests = table(spark, "catalog_requests", [
        ask(1, 89, kind="role", name="n"), ask(2, 90, kind="role", name="n"), ask(3, 3000, kind="role", name="n"), ask(4, -1, kind="role", name="n"),
        ask(5, 10, kind="role", name="later"), ask(6, 10, kind="role", name="N"), ask(7, 10, kind="role"),
        ask(8, 5, kind="database", warehouse_id="w", name="x"), ask(9, 200, kind="database", warehouse_id="w", name="x"),
        ask(10, 200, kind="database", warehouse_id="w", id="d1", name="other"), ask(11, 200, kind="database", warehouse_id="w", name="x.y"),
        ask(12, 200, kind="database", name="x"), ask(13, 9, kind="warehouse", name="x"), dict(ask(14, 9, kind="role", name="n"), action="import"),
    ])
    assert collect(history.lookups_as_of(requests, docs, listing)) == [
        (1, "role", "old", at(0), "found"), (2, "role", "tie", at(90), "found"), (3, "role", "tie", at(90), "found"), (4, "role", None, None, "not_yet"),
        (5, "role", None, None, "not_yet"), (6, "role", None, None, "not_found"), (7, "role", None, None, "not_found"),
        (8, "database", "d1", at(5), "found"), (9, "database", "d2", at(6), "found"), (10, "database", "d1", at(5), "found"),
        (11, "database", None, None, "not_found"), (12, "database", None, None, "not_found"),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_the_newest_earlier_fact_equals_a_search_through_all(spark, seed):
    rng = random.Random(seed)
    facts = [("hot" if rng.random() < 0.8 else rng.choice("ab"), at(rng.randrange(2000)), i, str(i)) for i in range(300)]
    requests = [(i, "hot" if rng.random() < 0.8 else rng.choice("abc"), at(rng.randrange(-60, 2200))) for i in range(300)]
    found = history.latest_before(spark.createDataFrame(requests, "request_id long, key string, at timestamp"), spark.createDataFrame(facts, "key string, at timestamp, pos long, value string"))
    got = {r.request_id: (r.found and r.found.value, r.known) for r in found.select("request_id", "found", F.col("known")).collect()}
    for i, key, time in requests:
        before = [(t, pos, value) for k, t, pos, value in facts if k == key and t <= time]
        assert got[i] == (max(before)[2] if before else None, any(k == key for k, *_ in facts))
