"""Small column-expression helpers.

Everything here returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDE_STATE = 1
SIDE_DESIRED = 2

_HEX = "[0-9a-fA-F]"
_UUID = f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
# The four textual UUID forms a standard parser accepts: hyphenated, braced,
# URN-prefixed and 32 bare hex digits.  ``\z`` anchors at the true end of the text.
UUID_PATTERN = rf"^(?:{_UUID}|\{{{_UUID}\}}|(?i:urn:uuid:){_UUID}|{_HEX}{{32}})\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_ids(*parts) -> Column:
    """``a/b/c`` from the parts; null when any part is null (never the text ``null``)."""
    cols = [col(p) for p in parts]
    pieces = [cols[0]]
    for c in cols[1:]:
        pieces += [F.lit("/"), c]
    return F.concat(*pieces)


def is_uuid(c) -> Column:
    return col(c).rlike(UUID_PATTERN)


def clean_set(c) -> Column:
    """Sorted distinct non-null elements of an array; null stays null."""
    return F.array_sort(F.array_distinct(F.filter(col(c), lambda x: x.isNotNull())))


def set_or_empty(c) -> Column:
    """Like ``clean_set`` with a null array read as empty."""
    return clean_set(F.coalesce(col(c), F.array().cast("array<string>")))


def null_if_empty(c) -> Column:
    c = col(c)
    return F.when(F.size(c) > 0, c)


def sets_equal(a, b) -> Column:
    """Set equality of two string arrays: order, duplicates and nulls ignored, null = empty."""
    return set_or_empty(a) == set_or_empty(b)


def flagged_privileges(plain="privileges", with_grant="privileges_with_grant") -> Column:
    """One ``struct(privilege, with_grant)`` per non-null element of the two privilege sets."""
    empty = F.array().cast("array<string>")
    a = F.transform(F.coalesce(col(plain), empty), lambda p: F.struct(p.alias("privilege"), F.lit(False).alias("with_grant")))
    b = F.transform(F.coalesce(col(with_grant), empty), lambda p: F.struct(p.alias("privilege"), F.lit(True).alias("with_grant")))
    return F.filter(F.concat(a, b), lambda s: s["privilege"].isNotNull())


def flagged_emails(admins="admin_members", plain="members") -> Column:
    """One ``struct(email, with_admin)`` per non-null element of the two member sets."""
    empty = F.array().cast("array<string>")
    a = F.transform(F.coalesce(col(admins), empty), lambda e: F.struct(e.alias("email"), F.lit(True).alias("with_admin")))
    b = F.transform(F.coalesce(col(plain), empty), lambda e: F.struct(e.alias("email"), F.lit(False).alias("with_admin")))
    return F.filter(F.concat(a, b), lambda s: s["email"].isNotNull())


def join_matching_nulls(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` where ``keys`` are equal, nulls included; still an equi-join."""
    renamed = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return left.join(renamed, same, how).drop(*[f"__{k}" for k in keys])


def action_of(side: Column, remove: str, add: str) -> tuple[Column, Column]:
    """``(action, phase)`` for a row seen on one side only: state-only removes, desired-only adds."""
    action = F.when(side == SIDE_STATE, F.lit(remove)).when(side == SIDE_DESIRED, F.lit(add))
    phase = F.when(side == SIDE_STATE, F.lit(1)).when(side == SIDE_DESIRED, F.lit(2)).cast("int")
    return action, phase
