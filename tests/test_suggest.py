"""Suggestions for unknown names against brute force."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from access_ledger.operators import suggest
from tests.frames import collect, table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def small(name):
    return "".join(c.lower() if c.isascii() else c for c in name)


def test_suggestions_equal_comparing_all_names(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abÄäé B", k=rng.randint(0, 7)))
    known, unknown = sorted({word() for _ in range(150)}), sorted({word() + rng.choice(["", "x"]) for _ in range(120)})
    want = []
    for name in unknown:
        near = [(distance(small(name), small(k)), k) for k in known]
        want += [("role", name, k, d) for d, k in near if d == min(near)[0] <= 2]
    frame = lambda kind, names: spark.createDataFrame([(kind, n) for n in names], "kind string, name string")
    assert collect(suggest.nearest_names(frame("role", unknown), frame("role", known).union(frame("email", unknown)))) == sorted(want)


def test_only_names_that_do_not_resolve_get_suggestions(spark):
    members = table(spark, "org_members", [dict(pos=1, member_id="1", email="ann@x.org"), dict(pos=2, member_id="2", email="bob@x.org")])
    sets = table(spark, "membership_sets", [
        dict(snapshot="desired", address="a", role_name="r", admin_members=["Ann@x.org", None], members=["bob@x.org", " ann@x.org", "obb@x.org", "nobody@else"]),
        dict(snapshot="state", address="a", role_name="r", admin_members=None, members=["ann@x.or"]),
        dict(snapshot="desired", address="b", role_name="r", admin_members=None, members=["Ann@x.org"]),
    ])
    docs = table(spark, "role_docs", [dict(pos=1, role_id="1", name="readers"), dict(pos=2, role_id="2", name="leaders")])
    ask = lambda i, name, action="lookup", kind="role": dict(request_id=i, action=action, kind=kind, name=name)
    requests = table(spark, "catalog_requests", [ask(1, "leader"), ask(2, "readers"), ask(3, None), ask(4, "rader", "import"), ask(5, "rader", kind="database"), ask(6, "eaders")])
    assert collect(suggest.suggest_names(sets, members, requests, docs)) == [
        ("email", " ann@x.org", "ann@x.org", 1), ("email", "Ann@x.org", "ann@x.org", 0), ("email", "obb@x.org", "bob@x.org", 2),
        ("role", "eaders", "leaders", 1), ("role", "eaders", "readers", 1), ("role", "leader", "leaders", 1),
    ]


def test_long_known_names_become_few_rows(spark):
    """A known name is joined under its remainders; their number must not grow with the square of its length."""
    known = spark.createDataFrame([("email", "somebody.with.a.long.name@department.example.org")], "kind string, name string")
    pairs = [(*p, 0, 0) for p in combinations(range(suggest.PIECES), 2)]
    assert known.select(F.explode(suggest._remainders("name", pairs))).count() <= 30
    typed = known.select("kind", F.regexp_replace("name", "body.with", "bdy.wiith").alias("name"))
    assert collect(suggest.nearest_names(typed, known), "distance") == [(2,)]
