"""Diffs, plans and next snapshots: what to remove and add so recorded state matches desired.

All diffs share one kernel: tag each row with its side (1 recorded, 2 declared), union,
group by the full row key and keep the keys seen on one side only.  That is a single
shuffle with map-side partial aggregation (``bit_or`` of the side bits), which also
removes repeated rows; no per-key arrays are ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_ledger.functions.attributes import (
    ALL_ATTRIBUTES,
    CHANGE_RULES,
    COMPUTED_ATTRIBUTES,
    KIND_ATTRIBUTES,
    attributes_object,
    parse_attributes,
)
from access_ledger.functions.columns import (
    SIDE_DESIRED,
    SIDE_STATE,
    action_of,
    flagged_emails,
    flagged_privileges,
    join_matching_nulls,
    sets_equal,
)
from access_ledger.operators.exports import current_grants, directory_lookup, grant_rows, latest_role_docs
from access_ledger.operators.reshape import expand_grants, grant_kind

# Privileges the service accepts at database scope.
DATABASE_PRIVILEGES = ("MODIFY_DATABASE", "LIST_TABLES", "CREATE_TABLE", "FUTURE_SELECT", "FUTURE_UPDATE", "FUTURE_DROP_TABLE")

DATABASE_GRANT_KEY = ("warehouse_id", "database_id", "role_id")
WAREHOUSE_GRANT_KEY = ("warehouse_id", "role_id")

#: Parts in which the exported rows of one role are looked through.
ROLE_PARTS = 32


def side_of(snapshot="snapshot"):
    return F.when(F.col(snapshot) == "state", F.lit(SIDE_STATE)).when(F.col(snapshot) == "desired", F.lit(SIDE_DESIRED))


def keyed_difference(a: DataFrame, b: DataFrame, on) -> DataFrame:
    """Rows of ``a`` with no match in ``b`` on ``on``; duplicates in ``a`` are kept."""
    return a.join(b.select(*on).distinct(), list(on), "left_anti")


def keyed_intersection(a: DataFrame, b: DataFrame, on) -> DataFrame:
    """Rows of ``a`` with a match in ``b`` on ``on``; duplicates in ``a`` are kept, never multiplied."""
    return a.join(b.select(*on).distinct(), list(on), "left_semi")


def one_sided(tagged: DataFrame, key, remove: str, add: str, side: str = "__side") -> DataFrame:
    """The diff kernel: keys of ``tagged`` seen on one side only, with ``action`` and ``phase``."""
    key = list(key)
    sides = tagged.groupBy(*key).agg(F.bit_or(side).alias("__sides")).filter(F.col("__sides") != (SIDE_STATE | SIDE_DESIRED))
    action, phase = action_of(F.col("__sides"), remove, add)
    return sides.select(*key, action.alias("action"), phase.alias("phase"))


def _grant_diff(grant_sets: DataFrame, scope: str, key) -> DataFrame:
    rows = grant_sets.filter(
        (F.col("scope") == scope) & (F.col("schema_version") == 1) & F.col("snapshot").isin("state", "desired")
    ).select(*key, side_of().alias("__side"), F.explode(flagged_privileges()).alias("p"))
    flat = rows.select(*key, F.col("p.privilege").alias("privilege"), F.col("p.with_grant").alias("with_grant"), "__side")
    return one_sided(flat, [*key, "privilege", "with_grant"], "revoke", "grant")


def diff_database_grants(grant_sets: DataFrame) -> DataFrame:
    """Revokes (phase 1) of recorded database grants not declared, then grants (phase 2).

    Rows compare on the full key ``(warehouse_id, database_id, role_id, privilege,
    with_grant)``, so a changed role or database revokes under the old key and grants
    under the new one, and a label moving between the two sets is a revoke and a grant.
    """
    return _grant_diff(grant_sets, "database", DATABASE_GRANT_KEY)


def diff_warehouse_grants(grant_sets: DataFrame) -> DataFrame:
    """The same diff on the warehouse key ``(warehouse_id, role_id)``; labels are not validated."""
    return _grant_diff(grant_sets, "warehouse", WAREHOUSE_GRANT_KEY)


def _membership_rows(membership_sets: DataFrame) -> DataFrame:
    ms = membership_sets.filter(F.col("snapshot").isin("state", "desired"))
    return ms.select("role_name", side_of().alias("__side"), F.explode(flagged_emails()).alias("m")).select(
        "role_name", "__side", F.col("m.email").alias("email"), F.col("m.with_admin").alias("with_admin")
    )


def role_presence(membership_sets: DataFrame) -> DataFrame:
    """Per role name, which snapshots hold it: 1 recorded, 2 declared, 3 both."""
    return membership_sets.filter(F.col("snapshot").isin("state", "desired")).groupBy("role_name").agg(
        F.bit_or(side_of()).alias("presence")
    )


def member_changes(resolved: DataFrame, presence: DataFrame, blocked: DataFrame) -> DataFrame:
    """Diff resolved ``(role_name, __side, email, with_admin, member_id)`` rows per role and tier.

    Roles on both sides are diffed unless blocked; roles only declared add their members;
    roles only recorded remove their plain members and keep their admins.
    """
    grouped = resolved.filter(F.col("member_id").isNotNull()).groupBy("role_name", "member_id", "with_admin").agg(
        F.bit_or("__side").alias("__sides"),
        F.max(F.when(F.col("__side") == SIDE_STATE, F.col("email"))).alias("__state_email"),
        F.max(F.when(F.col("__side") == SIDE_DESIRED, F.col("email"))).alias("__desired_email"),
    )
    flagged = grouped.join(presence, "role_name").join(blocked.select("role_name", F.lit(True).alias("__blocked")), "role_name", "left")
    both = F.col("presence") == (SIDE_STATE | SIDE_DESIRED)
    keep = (F.col("__sides") != (SIDE_STATE | SIDE_DESIRED)) & ~(both & F.coalesce(F.col("__blocked"), F.lit(False))) & (
        (F.col("__sides") == SIDE_DESIRED) | both | ~F.col("with_admin")
    )
    action, phase = action_of(F.col("__sides"), "remove", "add")
    return flagged.filter(keep).select(
        "role_name", "member_id",
        F.when(F.col("__sides") == SIDE_STATE, F.col("__state_email")).otherwise(F.col("__desired_email")).alias("email"),
        "with_admin", action.alias("action"), phase.alias("phase"),
    )


def resolve_membership_rows(membership_sets: DataFrame, org_members: DataFrame) -> DataFrame:
    """Both snapshots' memberships as ``(role_name, __side, email, with_admin, member_id)``."""
    return _membership_rows(membership_sets.distinct()).join(directory_lookup(org_members), "email", "left")


def diff_members(membership_sets: DataFrame, org_members: DataFrame) -> DataFrame:
    """Member removals (phase 1) and additions (phase 2) per role and tier, on resolved ids.

    A role on both sides with any email the directory does not know gives no rows.
    """
    ms = membership_sets.distinct()
    resolved = resolve_membership_rows(ms, org_members)
    blocked = resolved.filter(F.col("member_id").isNull()).select("role_name").distinct()
    return member_changes(resolved, role_presence(ms), blocked)


def unresolved_member_emails(membership_sets: DataFrame, org_members: DataFrame) -> DataFrame:
    """Violations for membership emails the directory does not know."""
    resolved = _membership_rows(membership_sets.distinct()).join(directory_lookup(org_members), "email", "left")
    return resolved.filter(F.col("member_id").isNull()).select(
        F.lit("membership").alias("kind"), F.col("role_name").alias("address"),
        F.when(F.col("with_admin"), F.lit("admin_members")).otherwise(F.lit("members")).alias("attribute"),
        F.lit("unknown_email").alias("code"), F.col("email").alias("value"),
    ).distinct()


def role_edges(resource_snapshots: DataFrame) -> DataFrame:
    """Parsed role relationships: ``(snapshot, address, parent_role_name, child_role_name, reason)``."""
    rows = resource_snapshots.filter(F.col("kind") == "role_relationship").distinct()
    parsed = parse_attributes(rows)
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("parent_role_name").isNull() | F.col("child_role_name").isNull(), F.lit("missing_attribute")),
    )
    return parsed.select("snapshot", "address", "schema_version", "attributes", "parent_role_name", "child_role_name", reason.alias("reason"))


def diff_role_edges(resource_snapshots: DataFrame) -> DataFrame:
    """Edges to remove (phase 1) and add (phase 2); edges are never changed in place."""
    edges = role_edges(resource_snapshots).filter(F.col("reason").isNull() & F.col("snapshot").isin("state", "desired"))
    tagged = edges.select("parent_role_name", "child_role_name", side_of().alias("__side"))
    return one_sided(tagged, ["parent_role_name", "child_role_name"], "remove", "add")


def deleted_addresses(df: DataFrame) -> DataFrame:
    """Addresses with a recorded row and no declared row."""
    state = df.filter(F.col("snapshot") == "state").select("address").distinct()
    desired = df.filter(F.col("snapshot") == "desired").select("address").distinct()
    return state.join(desired, "address", "left_anti")


def teardown_deleted_grants(grant_sets: DataFrame) -> DataFrame:
    """Revoke every recorded privilege of grant resources no longer declared (no refresh)."""
    gs = grant_sets.distinct()
    recorded = gs.filter(F.col("snapshot") == "state").join(deleted_addresses(gs), "address", "left_semi")
    rows = expand_grants(recorded)
    v0 = F.col("role_name").isNotNull() | F.col("database_name").isNotNull()
    return rows.select(
        "address", "scope", "warehouse_id",
        F.when(~v0, F.col("database_id")).alias("database_id"),
        F.when(~v0, F.col("role_id")).alias("role_id"),
        "role_name", "database_name", "privilege", "with_grant", F.lit("revoke").alias("action"),
    )


def teardown_deleted_memberships(membership_sets: DataFrame, org_members: DataFrame, include_admins: bool = False) -> DataFrame:
    """Remove the plain members of memberships no longer declared; admins stay.

    With ``include_admins`` the admins are removed as well (each email once).
    """
    ms = membership_sets.distinct()
    recorded = ms.filter(F.col("snapshot") == "state").join(deleted_addresses(ms), "address", "left_semi")
    emails = F.array_union(F.coalesce("members", F.array()), F.coalesce("admin_members", F.array())) if include_admins else F.col("members")
    rows = recorded.select("address", "role_name", F.explode(emails).alias("email")).filter(F.col("email").isNotNull())
    rows = rows.groupBy("address", "email").agg(F.max("role_name").alias("role_name"))
    resolved = rows.join(directory_lookup(org_members), "email", "left")
    return resolved.select(
        "address", "role_name", "email", "member_id",
        F.when(F.col("member_id").isNull(), F.lit("unknown_email")).otherwise(F.lit("remove")).alias("status"),
    )


def pick_one(df: DataFrame, keys, cols) -> DataFrame:
    """One row per ``keys``; conflicting rows resolve to the greatest, deterministically."""
    return df.groupBy(*keys).agg(F.max(F.struct(*cols)).alias("__r")).select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols])


def _plan(changed_rules, kind_col="kind"):
    """``changed`` array and ``action`` from ``[(kind, attribute, rule, differs)]``."""
    names = [F.when((F.col(kind_col) == k) & d, F.lit(a)) for k, a, _, d in changed_rules]
    changed = F.array_sort(F.array_compact(F.array(*names)))

    def any_rule(rule):
        conds = [(F.col(kind_col) == k) & d for k, _, r, d in changed_rules if r == rule]
        out = F.lit(False)
        for c in conds:
            out = out | c
        return out

    return changed, any_rule


def plan_grant_changes(grant_sets: DataFrame, membership_sets: DataFrame) -> DataFrame:
    """Label each grant and membership resource create, delete, replace, update or noop."""
    g = grant_sets.filter((F.col("schema_version") == 1) & F.col("snapshot").isin("state", "desired")).distinct().select(
        grant_kind().alias("kind"), "snapshot", "address", "warehouse_id", "database_id", "role_id",
        "privileges", "privileges_with_grant",
        F.lit(None).cast("string").alias("role_name"),
        F.lit(None).cast("array<string>").alias("admin_members"), F.lit(None).cast("array<string>").alias("members"),
    ).filter(F.col("kind").isNotNull())
    m = membership_sets.filter(F.col("snapshot").isin("state", "desired")).distinct().select(
        F.lit("membership").alias("kind"), "snapshot", "address",
        *[F.lit(None).cast("string").alias(c) for c in ("warehouse_id", "database_id", "role_id")],
        *[F.lit(None).cast("array<string>").alias(c) for c in ("privileges", "privileges_with_grant")],
        "role_name", "admin_members", "members",
    )
    attrs = ["warehouse_id", "database_id", "role_id", "privileges", "privileges_with_grant", "role_name", "admin_members", "members"]
    one = pick_one(g.unionByName(m), ["kind", "snapshot", "address"], attrs)
    s = one.filter(F.col("snapshot") == "state").drop("snapshot")
    d = one.filter(F.col("snapshot") == "desired").drop("snapshot")
    s = s.select("kind", "address", F.lit(True).alias("__in_s"), *[F.col(a).alias(f"s_{a}") for a in attrs])
    d = d.select("kind", "address", F.lit(True).alias("__in_d"), *[F.col(a).alias(f"d_{a}") for a in attrs])
    j = s.join(d, ["kind", "address"], "full_outer")

    def str_diff(a):
        return ~F.col(f"s_{a}").eqNullSafe(F.col(f"d_{a}"))

    def set_diff(a):
        return ~sets_equal(f"s_{a}", f"d_{a}")

    rules = [
        ("database_grants", "warehouse_id", "replace", str_diff("warehouse_id")),
        ("database_grants", "role_id", "update", str_diff("role_id")),
        ("database_grants", "database_id", "update", str_diff("database_id")),
        ("database_grants", "privileges", "update", set_diff("privileges")),
        ("database_grants", "privileges_with_grant", "update", set_diff("privileges_with_grant")),
        ("warehouse_grants", "role_id", "replace", str_diff("role_id")),
        ("warehouse_grants", "warehouse_id", "replace", str_diff("warehouse_id")),
        ("warehouse_grants", "privileges", "update", set_diff("privileges")),
        ("warehouse_grants", "privileges_with_grant", "update", set_diff("privileges_with_grant")),
        ("membership", "role_name", "replace", str_diff("role_name")),
        ("membership", "admin_members", "update", set_diff("admin_members")),
        ("membership", "members", "update", set_diff("members")),
    ]
    changed, any_rule = _plan(rules)
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    in_d = F.coalesce(F.col("__in_d"), F.lit(False))
    empty = F.array().cast("array<string>")
    action = (
        F.when(~in_s, F.lit("create")).when(~in_d, F.lit("delete"))
        .when(any_rule("replace"), F.lit("replace")).when(F.size(changed) > 0, F.lit("update")).otherwise(F.lit("noop"))
    )
    return j.select("kind", "address", action.alias("action"), F.when(in_s & in_d, changed).otherwise(empty).alias("changed"))


def parsed_resources(resource_snapshots: DataFrame, snapshots=("state", "desired")) -> DataFrame:
    """One parsed row per ``(kind, snapshot, address)`` with ``invalid`` for non-object text."""
    rows = resource_snapshots.filter(F.col("snapshot").isin(*snapshots)).distinct()
    parsed = parse_attributes(rows).withColumn("invalid", F.col("reason").isin("not_json", "not_object"))
    cols = ["invalid", "schema_version", "attributes", *ALL_ATTRIBUTES]
    return pick_one(parsed, ["kind", "snapshot", "address"], cols)


def plan_resource_changes(resource_snapshots: DataFrame) -> DataFrame:
    """Label each managed resource create, delete, replace, update, unsupported, noop or invalid.

    Declared attributes compare exactly, absent equal to null; computed attributes are
    ignored.  ``replace`` beats ``unsupported``, which beats ``update``.
    """
    return _planned_resources(resource_snapshots).select("kind", "address", "action", "changed")


def _planned_resources(resource_snapshots: DataFrame) -> DataFrame:
    one = parsed_resources(resource_snapshots)
    cols = ["invalid", "attributes", *ALL_ATTRIBUTES]
    s = one.filter(F.col("snapshot") == "state").select("kind", "address", F.lit(True).alias("__in_s"), *[F.col(c).alias(f"s_{c}") for c in cols])
    d = one.filter(F.col("snapshot") == "desired").select("kind", "address", F.lit(True).alias("__in_d"), *[F.col(c).alias(f"d_{c}") for c in cols])
    j = s.join(d, ["kind", "address"], "full_outer")
    rules = [
        (k, a, r, ~F.col(f"s_{a}").eqNullSafe(F.col(f"d_{a}")))
        for k, attrs in CHANGE_RULES.items() for a, r in attrs.items()
    ]
    changed, any_rule = _plan(rules)
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    in_d = F.coalesce(F.col("__in_d"), F.lit(False))
    invalid = F.coalesce(F.col("s_invalid"), F.lit(False)) | F.coalesce(F.col("d_invalid"), F.lit(False))
    empty = F.array().cast("array<string>")
    action = (
        F.when(invalid, F.lit("invalid")).when(~in_s, F.lit("create")).when(~in_d, F.lit("delete"))
        .when(any_rule("replace"), F.lit("replace")).when(any_rule("unsupported"), F.lit("unsupported"))
        .when(any_rule("update"), F.lit("update")).otherwise(F.lit("noop"))
    )
    return j.select("*", action.alias("action"), F.when(in_s & in_d & ~invalid, changed).otherwise(empty).alias("changed"))


def apply_resource_changes(resource_snapshots: DataFrame) -> DataFrame:
    """The next recorded snapshot of non-grant resources after the planned actions.

    ``noop``/``update`` take the declared attributes plus the recorded computed ones;
    ``create``/``replace`` take the declared ones with computed attributes unset;
    ``unsupported``/``invalid`` keep the recorded row; ``delete`` drops it.
    """
    planned = _planned_resources(resource_snapshots)
    keep_computed = F.col("action").isin("noop", "update")
    fields = []
    for a in ALL_ATTRIBUTES:
        owners = [k for k in KIND_ATTRIBUTES if a in KIND_ATTRIBUTES[k]]
        computed_for = [k for k in owners if a in COMPUTED_ATTRIBUTES[k]]
        declared_for = [k for k in owners if a not in COMPUTED_ATTRIBUTES[k]]
        value = F.when(F.col("kind").isin(*declared_for), F.col(f"d_{a}")) if declared_for else F.lit(None)
        if computed_for:
            value = F.when(F.col("kind").isin(*computed_for), F.when(keep_computed, F.col(f"s_{a}"))).otherwise(value)
        fields.append(value.alias(a))
    rebuilt = planned.select("kind", "address", "action", *fields)
    rebuilt = rebuilt.select("kind", "address", "action", attributes_object().alias("attributes"))
    kept = planned.filter(F.col("action").isin("unsupported", "invalid") & F.col("__in_s").isNotNull()).select(
        "kind", "address", "action", F.col("s_attributes").alias("attributes")
    )
    written = rebuilt.filter(F.col("action").isin("noop", "update", "create", "replace"))
    return written.unionByName(kept)


def has_bad_privilege(arr: str, allowed) -> "F.Column":
    """True when the array holds a null element or a label outside ``allowed``."""
    return F.coalesce(F.exists(F.col(arr), lambda p: p.isNull() | ~p.isin(*allowed)), F.lit(False))


def _desired_grant_rows(gs: DataFrame, key, allowed) -> tuple[DataFrame, DataFrame]:
    """Declared expansion per address and the addresses whose declared sets are invalid."""
    desired = gs.filter(F.col("snapshot") == "desired")
    rows = desired.select("address", *key, F.explode(flagged_privileges()).alias("p")).select(
        "address", *key, F.col("p.privilege").alias("privilege"), F.col("p.with_grant").alias("with_grant")
    )
    if allowed is None:
        invalid = desired.limit(0).select("address")
    else:
        invalid = desired.filter(has_bad_privilege("privileges", allowed) | has_bad_privilege("privileges_with_grant", allowed))
        invalid = invalid.select("address").distinct()
    return rows, invalid


def upgrade_state_keys(state_v0: DataFrame, role_docs: DataFrame, namespace_listing: DataFrame) -> DataFrame:
    """Version-0 recorded grants with ``role_id`` and ``database_id`` resolved from names.

    Columns: ``address``, ``role_id``, ``database_id`` (null when unresolved or ambiguous),
    the match counts, and the v0 row's own columns.
    """
    from access_ledger.operators.exports import database_names, ids_by_name

    roles = ids_by_name(role_docs.select(F.col("name").alias("role_name"), "role_id"), "role_name", "role_id", "__rid")
    dbs = database_names(namespace_listing).filter(F.col("single_name").isNotNull()).select(
        "warehouse_id", F.col("single_name").alias("database_name"), F.col("database_id").alias("__dbid_src")
    )
    db_ids = ids_by_name(dbs, ["warehouse_id", "database_name"], "__dbid_src", "__dbid")
    out = state_v0.drop("role_id", "database_id").join(roles, "role_name", "left").join(db_ids, ["warehouse_id", "database_name"], "left")
    return out.withColumnRenamed("__rid", "role_id").withColumnRenamed("__dbid", "database_id").fillna(
        0, subset=["__rid_count", "__dbid_count"]
    ).withColumnRenamed("__rid_count", "role_matches").withColumnRenamed("__dbid_count", "database_matches")


def grant_sides(grant_sets: DataFrame, grant_listing: DataFrame, scope: str, key, allowed=None, state_keys=None):
    """The two sides of a grant reconcile, per address.

    Returns ``(current_rows, declared_rows, invalid, desired_keys)``: the current
    grants of each recorded address's key (refreshed from the export, so unmanaged
    keys are never touched), each declared address's expansion, the declared addresses
    whose sets fail ``allowed``, and each declared address's key.
    """
    key = list(key)
    gs = grant_sets.filter(F.col("scope") == scope)
    if state_keys is None:
        state_keys = gs.filter((F.col("snapshot") == "state") & (F.col("schema_version") == 1)).select("address", *key)
    state_keys = state_keys.select("address", *key).filter(F.col("role_id").isNotNull()).distinct()
    current = current_grants(grant_listing, scope=scope, keys=state_keys).select(*key, "privilege", "with_grant")
    current_rows = state_keys.join(current, key)
    declared_rows, invalid = _desired_grant_rows(gs, key, allowed)
    desired_keys = pick_one(gs.filter(F.col("snapshot") == "desired"), ["address"], key)
    return current_rows, declared_rows, invalid, desired_keys


def grant_changes(current_rows: DataFrame, declared_rows: DataFrame, invalid: DataFrame, key) -> DataFrame:
    """Revokes of current grants not declared, grants of declared ones not current."""
    key = list(key)
    cols = ["address", *key, "privilege", "with_grant"]
    tagged = current_rows.select(*cols, F.lit(SIDE_STATE).alias("__side")).unionByName(
        declared_rows.select(*cols, F.lit(SIDE_DESIRED).alias("__side"))
    ).join(invalid, "address", "left_anti")
    return one_sided(tagged, cols, "revoke", "grant").select(*key, "privilege", "with_grant", "action", "phase").distinct()


def next_grant_state(current_rows: DataFrame, declared_rows: DataFrame, invalid: DataFrame, desired_keys: DataFrame, key) -> DataFrame:
    """The grant state after the changes, as one complete snapshot by address.

    A valid declared address holds its declared expansion; an invalid declared address
    that is also recorded keeps its current grants (under its declared key columns);
    an address only recorded has no rows.
    """
    key = list(key)
    cols = ["address", *key, "privilege", "with_grant"]
    valid = declared_rows.join(invalid, "address", "left_anti").select(*cols)
    kept = current_rows.join(invalid, "address", "left_semi").select("address", "privilege", "with_grant").join(desired_keys, "address").select(*cols)
    return valid.unionByName(kept).distinct()


def membership_reconcile_rows(membership_sets: DataFrame, org_members: DataFrame, role_docs: DataFrame):
    """Both sides of a membership reconcile, the presence of each role and the blocked roles.

    The recorded side is each role's latest document (refreshed), the declared side the
    desired sets; both resolve emails through the directory.  Returns
    ``(resolved_rows, presence, blocked_reasons)`` where ``blocked_reasons`` has one row
    per ``(role_name, reason)`` for roles on both sides.
    """
    ms = membership_sets.filter(F.col("snapshot").isin("state", "desired")).distinct()
    presence = role_presence(ms)
    directory = directory_lookup(org_members)
    docs = latest_role_docs(role_docs, by="name", columns=["members"]).select(F.col("name").alias("role_name"), "members")
    recorded_roles = presence.filter(F.col("presence").bitwiseAND(SIDE_STATE) != 0).select("role_name", "presence")
    current = recorded_roles.join(docs, "role_name").select(
        "role_name", F.lit(SIDE_STATE).alias("__side"), F.explode("members").alias("m")
    ).select(
        "role_name", "__side", F.col("m.email").alias("email"), F.coalesce(F.col("m.withAdmin"), F.lit(False)).alias("with_admin")
    ).filter(F.col("email").isNotNull())
    desired = ms.filter(F.col("snapshot") == "desired")
    declared = desired.select("role_name", F.lit(SIDE_DESIRED).alias("__side"), F.explode(flagged_emails()).alias("m")).select(
        "role_name", "__side", F.col("m.email").alias("email"), F.col("m.with_admin").alias("with_admin")
    )
    resolved = current.unionByName(declared).join(directory, "email", "left")
    both = presence.filter(F.col("presence") == (SIDE_STATE | SIDE_DESIRED)).select("role_name")
    unknown = resolved.filter(F.col("member_id").isNull()).select("role_name", F.lit("unknown_email").alias("reason"))
    overlap = desired.filter(F.size(F.array_intersect(F.col("admin_members"), F.col("members"))) > 0).select(
        "role_name", F.lit("admin_member_overlap").alias("reason")
    )
    null_admins = desired.filter(F.col("admin_members").isNull()).select("role_name", F.lit("null_admin_members").alias("reason"))
    no_doc = recorded_roles.join(docs, "role_name", "left_anti").select("role_name", F.lit("no_role_document").alias("reason"))
    blocked = unknown.unionByName(overlap).unionByName(null_admins).unionByName(no_doc).distinct().join(both, "role_name", "left_semi")
    return resolved, presence, blocked


def reconcile_membership_changes(membership_sets: DataFrame, org_members: DataFrame, role_docs: DataFrame) -> DataFrame:
    """Member removals and additions bringing each role's current membership to its declared sets."""
    resolved, presence, blocked = membership_reconcile_rows(membership_sets, org_members, role_docs)
    return member_changes(resolved, presence, blocked.select("role_name").distinct())


def edge_reconcile(resource_snapshots: DataFrame, role_docs: DataFrame):
    """Refreshed recorded edges against declared ones.

    Returns ``(changes, errors)``: removals of current edges not declared and additions
    of declared edges not current, and the recorded edges whose parent has no document.
    """
    edges = role_edges(resource_snapshots).filter(F.col("reason").isNull())
    pair = ["parent_role_name", "child_role_name"]
    recorded = edges.filter(F.col("snapshot") == "state").select(*pair).distinct()
    declared = edges.filter(F.col("snapshot") == "desired").select(*pair).distinct()
    docs = latest_role_docs(role_docs, by="name", columns=["children"])
    listed = docs.select(F.col("name").alias("parent_role_name"), F.explode("children.name").alias("child_role_name")).distinct()
    parents = docs.select(F.col("name").alias("parent_role_name"))
    errors = recorded.join(parents, "parent_role_name", "left_anti")
    current = recorded.join(listed, pair, "left_semi")
    tagged = current.select(*pair, F.lit(SIDE_STATE).alias("__side")).unionByName(declared.select(*pair, F.lit(SIDE_DESIRED).alias("__side")))
    changes = one_sided(tagged.join(errors, pair, "left_anti"), pair, "remove", "add")
    return changes, errors


def apply_member_changes(recorded: DataFrame, changes: DataFrame) -> DataFrame:
    """Recorded ``(role_name, member_id, with_admin, email)`` rows, minus removals, plus additions.

    A removal deletes the role's row for that member whatever its admin flag.  One row
    per ``(role_name, member_id, with_admin)``; ``email`` is the declared text for added rows.
    """
    recorded = recorded.select("role_name", "member_id", "with_admin", "email", F.lit(0).alias("__added"))
    removals = changes.filter(F.col("phase") == 1).select("role_name", "member_id").distinct()
    additions = changes.filter(F.col("phase") == 2).select("role_name", "member_id", "with_admin", "email", F.lit(1).alias("__added"))
    rows = recorded.join(removals, ["role_name", "member_id"], "left_anti").unionByName(additions)
    return rows.groupBy("role_name", "member_id", "with_admin").agg(
        F.max_by("email", F.struct("__added", "email")).alias("email")
    )


def recorded_members(membership_sets: DataFrame, org_members: DataFrame) -> DataFrame:
    """Recorded memberships resolved through the directory; ``member_id`` null when unknown."""
    resolved = resolve_membership_rows(membership_sets.filter(F.col("snapshot") == "state"), org_members)
    return resolved.select("role_name", "member_id", "with_admin", "email")


def unmanaged_grants(grant_listing: DataFrame, grant_sets: DataFrame) -> DataFrame:
    """Current exported grants whose key no recorded or declared grant resource manages."""
    from access_ledger.operators.exports import GRANT_KEY

    current = current_grants(grant_listing)
    managed = grant_sets.filter(F.col("schema_version") == 1).select(*GRANT_KEY).distinct()
    c = current.alias("c")
    m = managed.alias("m")
    return c.join(m, _null_safe(c, m, GRANT_KEY), "left_anti").select(
        *GRANT_KEY, "role_name", "privilege", "with_grant"
    )


def _null_safe(left: DataFrame, right: DataFrame, cols):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def grants_without_role_document(grant_listing: DataFrame, role_docs: DataFrame) -> DataFrame:
    """Export rows whose role id has no fetched document; every repeated row is kept.

    The ids without a document are found first.  The rows then meet only those, in
    ``ROLE_PARTS`` parts per role, so that no task sorts all rows of a busy role.
    """
    rows = grant_rows(grant_listing)
    missing = rows.select("role_id").distinct().join(role_docs.select("role_id").distinct(), "role_id", "left_anti")
    missing = missing.select("role_id", F.explode(F.sequence(F.lit(0), F.lit(ROLE_PARTS - 1))).alias("part"))
    part = F.pmod(F.xxhash64("warehouse_id", "database_id", "privilege", "fetched_at"), F.lit(ROLE_PARTS)).cast("int")
    return join_matching_nulls(rows.withColumn("part", part), missing, ["role_id", "part"], "left_semi").select(
        "warehouse_id", "database_id", "scope", "role_id", "role_name", "privilege", "with_grant", "fetched_at"
    )


def grants_on_listed_databases(grant_listing: DataFrame, namespace_listing: DataFrame) -> DataFrame:
    """Database-scope export rows whose database is listed in its warehouse; never multiplied."""
    listed = namespace_listing.select("warehouse_id", "database_id").distinct()
    rows = grant_rows(grant_listing).filter(F.col("scope") == "database")
    return rows.join(listed, ["warehouse_id", "database_id"], "left_semi").select(
        "warehouse_id", "database_id", "scope", "role_id", "role_name", "privilege", "with_grant", "fetched_at"
    )


def shared_grant_keys(grant_sets: DataFrame) -> DataFrame:
    """Grant keys held by several addresses, with the labels that some of them declare and others don't.

    Such an address would revoke what another one declares.  An address holds a key with a
    recorded or declared row on it; without a declared row it declares nothing there.
    """
    rows, names = grant_sets.filter(F.col("schema_version") == 1), ["scope", "warehouse_id", "database_id", "role_id"]
    declared = lambda c: F.flatten(F.collect_set(F.when(F.col("snapshot") == "desired", F.filter(c, lambda x: x.isNotNull()))))
    holders = rows.groupBy(*names, "address").agg(*(F.array_distinct(declared(c)).alias(c) for c in ("privileges", "privileges_with_grant")))
    shared = holders.groupBy(*names).agg(
        F.sort_array(F.collect_list("address")).alias("addresses"),
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("privileges", "privileges_with_grant")),
    ).filter(F.size("addresses") > 1)

    def contested(c: str):
        times = lambda label: F.size(F.filter(c, lambda x: x == label))
        return F.sort_array(F.filter(F.array_distinct(c), lambda label: times(label) < F.size("addresses")))

    return shared.select(*names, "addresses", contested("privileges").alias("contested"), contested("privileges_with_grant").alias("contested_with_grant"))
