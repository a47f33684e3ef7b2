"""Cycles and superfluous edges of a role hierarchy, without all pairs of a cycle's members.

Roles that contain each other form a component.  It is found through the smallest number
that each role reaches and the smallest that reaches it: if both are the same, that role
belongs to the component of the role with this number.  Edges between roles that differ in
either can't lie on a cycle, so they are dropped, and the rest is numbered anew at random.
This goes on until the edges left are few enough for one task.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_ledger.session import stored

#: Edges that one task may finish; at about 300 bytes each they fit in any executor's memory.
ONE_TASK = 1_000_000


def _inner(edges: DataFrame) -> DataFrame:
    """Edges that may lie on a cycle: something leads to their parent and away from their child."""
    reached, leaving = edges.select(F.col("b").alias("a")).distinct(), edges.select(F.col("a").alias("b")).distinct()
    return edges.join(reached, "a", "left_semi").join(leaving, "b", "left_semi").select("a", "b")


def lowest_reached(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) reaches, itself included: ``node``, ``down``, and ``up`` against the edges.

    In every round a node learns what its neighbours have reached, and what the node that it
    has reached has reached.  With nodes numbered at random, a plain ring or path of 10,000 takes
    about 40 rounds; one with many dead ends beside it takes more, up to its length.
    """
    arcs = stored(edges.select(F.lit("down").alias("way"), "a", "b").union(edges.select(F.lit("up"), "b", "a")))
    ends = arcs.select("way", F.col("a").alias("node")).union(arcs.select("way", "b")).distinct()
    state = stored(ends.select("way", "node", F.col("node").alias("low"), F.lit(True).alias("moved")))
    while not state.filter("moved").isEmpty():
        known = state.select("way", "node", "low", F.col("low").alias("before"))
        told = state.select("way", F.col("node").alias("b"), "low")
        near = arcs.join(told, ["way", "b"]).groupBy("way", F.col("a").alias("node")).agg(F.min("low").alias("low"))
        beyond = state.select("way", F.col("node").alias("low"), F.col("low").alias("beyond")).filter("low != beyond")
        far = state.join(beyond, ["way", "low"]).select("way", "node", F.col("beyond").alias("low"))
        unknown = F.lit(None).cast("long").alias("before")
        every = known.union(near.select("*", unknown)).union(far.select("*", unknown))
        lows = every.groupBy("way", "node").agg(F.min("low").alias("low"), F.max("before").alias("before"))
        state = stored(lows.select("way", "node", "low", (F.col("low") < F.col("before")).alias("moved")))
    sides = [F.min(F.when(F.col("way") == way, F.col("low"))).alias(way) for way in ("down", "up")]
    return state.groupBy("node").agg(*sides)


def _finished(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for ``edges`` that fit in one task, by two walks along every edge."""

    def each(batches):
        ahead, back = defaultdict(list), defaultdict(list)
        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                ahead[a].append(b)
                back[b].append(a)
        left, seen = [], set()  # nodes, each after all that can only be reached through it
        for start in list(ahead):
            path = [] if start in seen else [(start, iter(ahead[start]))]
            seen.add(start)
            while path:
                node, rest = path[-1]
                if (after := next((b for b in rest if b not in seen), None)) is None:
                    left.append(path.pop()[0])
                else:
                    seen.add(after)
                    path.append((after, iter(ahead.get(after, ()))))
        roots = {}
        for start in reversed(left):
            reached = [] if start in roots else [start]
            while reached:
                if (node := reached.pop()) not in roots:
                    roots[node] = start
                    reached += back.get(node, ())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (roots.keys(), roots.values())], ["node", "root"])

    return edges.coalesce(1).mapInArrow(each, "node long, root long")


def strong_components(edges: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """``node`` and ``root`` of every node that may lie on a cycle with others; equal roots are one component.

    ``edges`` has two long columns, ``a`` and ``b``, whose values should be random.  Once no
    more than ``one_task`` edges are left, a single task finishes them.
    """
    numbers, found = random.Random(0), []
    left = stored(_inner(_inner(edges.filter("a != b").distinct())))
    while left.count() > one_task:
        anew = F.lit(numbers.getrandbits(63))  # another order of the nodes that can be undone
        lows = lowest_reached(left.select(*(F.col(c).bitwiseXOR(anew).alias(c) for c in "ab")))
        lows = stored(lows.select(F.col("node").bitwiseXOR(anew).alias("node"), "down", "up"))
        found.append(lows.filter("down = up").select("node", F.col("down").bitwiseXOR(anew).alias("root")))
        a, b = (lows.filter("down != up").withColumnRenamed("node", c) for c in "ab")
        left = stored(_inner(left.join(a, "a").join(b, ["b", "down", "up"]).select("a", "b")))
    roots = _finished(left)
    for part in found:
        roots = roots.union(part)
    return roots


def _numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``parent_role_name`` and ``child_role_name`` as ``a`` and ``b``, and the ``node`` of each ``role_name``."""
    pairs = edges.select("parent_role_name", "child_role_name").dropna().distinct()
    names = pairs.select(F.explode(F.array("parent_role_name", "child_role_name")).alias("role_name")).distinct()
    # The hash of one long is another for each, so no two roles share a node.
    names = stored(names.select("role_name", F.xxhash64(F.monotonically_increasing_id()).alias("node")))
    a, b = (names.withColumnsRenamed({"role_name": side, "node": c}) for side, c in (("parent_role_name", "a"), ("child_role_name", "b")))
    return stored(pairs.join(a, "parent_role_name").join(b, "child_role_name")), names


def _with_roots(edges: DataFrame, names: DataFrame) -> DataFrame:
    roots = strong_components(edges.select("a", "b"))
    return names.join(roots, "node", "left").select("role_name", "node", F.coalesce("root", "node").alias("root"))


def role_components(declared_role_edges: DataFrame) -> DataFrame:
    """Every role with its component: the roles that contain it and that it contains.

    ``component`` is the smallest name in it, ``size`` its number of roles; ``cyclic`` is
    true if the role contains itself, directly or through others.  Edges without a name on
    either side are ignored.
    """
    edges, names = _numbered(declared_role_edges)
    members = _with_roots(edges, names)
    groups = members.groupBy("root").agg(F.min("role_name").alias("component"), F.count("*").alias("size"))
    own = edges.filter("a = b").select(F.col("a").alias("node"), F.lit(True).alias("own"))
    found = members.join(groups, "root").join(own, "node", "left")
    return found.select("role_name", "component", "size", ((F.col("size") > 1) | F.col("own").isNotNull()).alias("cyclic"))


def redundant_role_edges(declared_role_edges: DataFrame) -> DataFrame:
    """Relationships between components that a longer path through a third one already implies.

    All of them can be dropped at once without changing who contains whom.  Edges inside a
    component are never redundant, and neither are several edges between the same two.
    An edge can only be superfluous if its child has another parent that lies below its own
    parent, so what is looked up is whether one parent of a role contains another.
    """
    edges, names = _numbered(declared_role_edges)
    roots = stored(_with_roots(edges, names).select("node", "root"))
    numbers = stored(roots.select("root").distinct().select("root", F.monotonically_increasing_id().alias("number")))  # pairs of small numbers compress well
    roots = roots.join(numbers, "root").select("node", F.col("number").alias("root"))
    a, b = (roots.withColumnsRenamed({"node": c, "root": f"{c}_root"}) for c in "ab")
    placed = stored(edges.join(a, "a").join(b, "b").filter("a_root != b_root").select("parent_role_name", "child_role_name", "a_root", "b_root"))
    parents = stored(placed.select(F.col("a_root").alias("above"), F.col("b_root").alias("below")).distinct())
    several = parents.groupBy("below").count().filter("count > 1").select("below")
    asked = stored(parents.join(several, "below", "left_semi").select("above", "below"))
    contains = all_below(_between(_between(parents, asked), asked))
    inner = asked.withColumnsRenamed({"above": "between", "below": "b_root"})
    implied = contains.withColumnsRenamed({"above": "a_root", "below": "between"}).join(inner, "between")
    return placed.join(implied.select("a_root", "b_root").distinct(), ["a_root", "b_root"], "left_semi").select("parent_role_name", "child_role_name")


def _between(edges: DataFrame, asked: DataFrame) -> DataFrame:
    """``edges`` that may lead from one parent in ``asked`` to another: none ends in a role that neither is one nor leads on."""
    ends = asked.select("above")
    onward = ends.union(edges.select("above")).distinct().withColumnRenamed("above", "below")
    reached = ends.union(edges.select("below")).distinct()
    return edges.join(onward, "below", "left_semi").join(reached, "above", "left_semi").select("above", "below")


def all_below(edges: DataFrame) -> DataFrame:
    """All pairs joined by a path of ``edges`` (``above``, ``below``) without cycles; every round doubles the length of the paths.

    A round goes on only from pairs whose shortest path has exactly the length reached so far
    So a pair is found through the few roles at that distance, not through every role between
    the two, and it is written once.
    """
    far = stored(edges.select("above", "below").distinct())
    near, known, shorter, exact = far.limit(0), 0, 1, 2
    while not far.isEmpty():
        step = far.select(F.col("above").alias("below"), F.col("below").alias("end"))
        further = lambda pairs: pairs.join(step, "below").select("above", F.col("end").alias("below"))
        new = further(near).withColumn("length", F.lit(shorter)).union(further(far).withColumn("length", F.lit(exact)))
        near = near.union(far)
        every = near.withColumn("length", F.lit(known)).union(new)
        found = stored(every.groupBy("above", "below").agg(F.min("length").alias("length")).filter(F.col("length") != known))
        near = near.union(found.filter(F.col("length") == shorter).drop("length"))
        far = found.filter(F.col("length") == exact).drop("length")
    return near
