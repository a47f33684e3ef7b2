"""Cycles and superfluous edges of a declared hierarchy, against plain searches."""

import random

import pytest

from access_ledger.operators import components
from tests.frames import collect, table


def below(edges):
    """All that a path of one edge or more leads to, by role."""
    children, out = {}, {}
    for a, b in edges:
        children.setdefault(a, set()).add(b)
    for start in {x for e in edges for x in e}:
        seen, left = set(), [start]
        while left:
            new = children.get(left.pop(), set()) - seen
            seen |= new
            left += new
        out[start] = seen
    return out


def declared(spark, edges):
    return table(spark, "declared_role_edges", [dict(edge_id=i, parent_role_name=a, child_role_name=b) for i, (a, b) in enumerate(edges)])


CASES = {
    "tree": [("a", "b"), ("a", "c"), ("b", "d"), ("a", "b")],
    "self": [("a", "a"), ("a", "b"), ("B", "b"), ("b", "B"), (None, "a"), ("c", None)],
    "two rings on a path": [("r", "a"), ("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "d"), ("r", "c"), ("r", "e"), ("a", "c")],
    "nothing": [],
}
for seed in (1, 2):
    rng = random.Random(seed)
    CASES[f"random {seed}"] = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(20 + 20 * seed)]


@pytest.mark.parametrize("case", CASES)
def test_components_and_redundant_edges_equal_plain_searches(spark, case):
    edges = sorted({(a, b) for a, b in CASES[case] if a and b})
    reach = below(edges)
    component = {a: min({a, *(b for b in reach[a] if a in reach[b])}) for a in reach}
    size = {c: sum(x == c for x in component.values()) for c in component.values()}
    want = sorted((a, component[a], size[component[a]], a in reach[a]) for a in reach)
    assert collect(components.role_components(declared(spark, CASES[case]))) == want
    between = lambda a, b: any(component[x] not in (component[a], component[b]) and b in reach[x] for x in reach[a])
    superfluous = {(a, b) for a, b in edges if component[a] != component[b] and between(a, b)}
    got = components.redundant_role_edges(declared(spark, CASES[case]))
    assert collect(got) == sorted(superfluous)
    assert {a: x for a, x in below(sorted({*edges} - superfluous)).items() if x} == {a: x for a, x in reach.items() if x}


def test_long_rings_and_paths_are_found_whole(spark):
    ring = spark.range(10_000).selectExpr("'r' || id AS parent_role_name", "'r' || (id + 1) % 10000 AS child_role_name")
    path = spark.range(10_000).selectExpr("'p' || id AS parent_role_name", "'p' || (id + 1) AS child_role_name")
    got = components.role_components(ring.union(path)).groupBy("size", "cyclic").agg({"component": "min", "role_name": "count"})
    assert sorted((r["min(component)"], r["size"], r["count(role_name)"], r.cyclic) for r in got.collect()) == [("p0", 1, 10_001, False), ("r0", 10_000, 10_000, True)]


def test_components_beyond_one_task_are_the_same(spark):
    rng = random.Random(9)
    edges = [(rng.randrange(1, 60), rng.randrange(1, 60)) for _ in range(75)] + [(100 + i, 100 + (i + 1) % 30) for i in range(30)]
    frame = spark.createDataFrame([(a * 7919 % 1009, b * 7919 % 1009) for a, b in edges], "a long, b long")

    def groups(one_task):
        found = {}
        for node, root in components.strong_components(frame, one_task).collect():
            found.setdefault(root, set()).add(node)
        return sorted(sorted(nodes) for nodes in found.values() if len(nodes) > 1)

    beyond = groups(0)
    assert beyond == groups(1_000) and max(map(len, beyond)) >= 30


def test_pairs_below_each_role_are_found_through_few_others(spark):
    """On a path of 200 roles with short cuts, trying every role between two would make over a million rows."""
    edges = [(i, i + 1) for i in range(200)] + [(i, i + 3) for i in range(0, 198, 3)]
    tried = spark.sparkContext.accumulator(0)

    def counted(frame):
        def each(batches):
            for batch in batches:
                tried.add(batch.num_rows)
                yield batch

        return frame.mapInArrow(each, frame.schema)

    frames = type(spark.range(1))
    join = frames.join
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frames, "join", lambda self, *args: counted(join(self, *args)))
        found = components.all_below(spark.createDataFrame(edges, "above long, below long"))
    assert collect(found) == [(a, b) for a in range(200) for b in range(a + 1, 201)]
    assert tried.value < 200_000
