"""Suggestions for names that nobody knows: the known names within two typing errors."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The greatest distance of a suggestion.
MOST_EDITS = 2
#: Pieces of a known name, of which the edits leave all but two as they are.
PIECES = 8


def folded(name) -> Column:
    """A name with A-Z as a-z; other letters stay as they are."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(name, capitals, capitals.lower())


def _remainders(text: str, alignments: list[tuple[int, int, int, int]]) -> Column:
    """Hashes of what is left of a text without two of its pieces, for each of ``alignments``.

    An alignment ``(i, j, longer, moved)`` supposes that the text came from one with
    ``longer`` characters less by edits in the pieces ``i`` and ``j`` only, which moved what
    stands between them by ``moved``.  The pieces are those of that other text.
    """
    length, start = F.char_length(text), lambda n, i: F.floor(n * i / PIECES).cast("int")

    def left(x: Column) -> Column:
        n = length - x["longer"]
        begin, end, again, last = start(n, x["i"]), start(n, x["i"] + 1), start(n, x["j"]), start(n, x["j"] + 1)
        between = F.substr(F.col(text), end + x["moved"] + 1, again - end)
        return F.xxhash64(n, x["i"], x["j"], F.left(F.col(text), begin), between, F.substr(F.col(text), last + x["longer"] + 1))

    names = "i", "j", "longer", "moved"
    return F.transform(F.array(*(F.struct(*(F.lit(v).alias(c) for c, v in zip(names, x, strict=True))) for x in alignments)), left)


def nearest_names(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """For each of ``unknown`` the closest of ``known`` names of its kind, two edits away at most.

    Both have distinct ``kind`` and ``name``.  An edit inserts, deletes or replaces a
    character; case counts only beyond A-Z.  Two edits change no more than two pieces of a
    known name, so the names are joined on the rest of it; only names that meet are compared.
    Returns ``kind``, ``name``, ``suggestion``, ``distance``; all ties.
    """
    pairs, edits = list(combinations(range(PIECES), 2)), range(-MOST_EDITS, MOST_EDITS + 1)
    moves = [(longer, moved) for longer in edits for moved in edits if abs(moved) + abs(longer - moved) <= MOST_EDITS]
    a = unknown.select("kind", "name", folded("name").alias("typed"))
    a = a.select("kind", "name", F.explode(_remainders("typed", [(*p, *m) for p in pairs for m in moves])).alias("left"))
    b = known.select("kind", F.col("name").alias("suggestion"), folded("name").alias("meant"))
    b = b.select("kind", "suggestion", F.explode(_remainders("meant", [(*p, 0, 0) for p in pairs])).alias("left"))
    near = F.levenshtein(folded("name"), folded("suggestion"), MOST_EDITS)
    met = a.join(b, ["kind", "left"]).select("kind", "name", "suggestion", near.cast("int").alias("distance")).filter("distance >= 0").distinct()
    closest = F.min("distance").over(Window.partitionBy("kind", "name"))
    return met.withColumn("closest", closest).filter("distance = closest").drop("closest")


def suggest_names(membership_sets: DataFrame, org_members: DataFrame, catalog_requests: DataFrame, role_docs: DataFrame) -> DataFrame:
    """Suggestions for declared emails that the directory lacks and for looked-up roles that don't exist."""
    of = lambda rows, kind, name: rows.select(F.lit(kind).alias("kind"), F.col(name).alias("name")).filter("name IS NOT NULL").distinct()
    declared = membership_sets.filter("snapshot = 'desired'").select(
        F.explode(F.concat(*(F.coalesce(c, F.array().cast("array<string>")) for c in ("admin_members", "members")))).alias("email")
    )
    asked = catalog_requests.filter("action = 'lookup' AND kind = 'role'")
    known = of(org_members, "email", "email").union(of(role_docs, "role", "name"))
    unknown = of(declared, "email", "email").union(of(asked, "role", "name")).join(known, ["kind", "name"], "left_anti")
    return nearest_names(unknown, known)
