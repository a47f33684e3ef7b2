"""Properties: results do not depend on partitioning, and applying a diff reaches the declared side."""

import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from access_ledger.operators import exports, reconcile
from access_ledger.sources.tables import Catalog
from tests.compare import rows_of
from tests.frames import table


def test_results_survive_repartitioning(spark, data_dir):
    cat = Catalog(spark, os.path.join(data_dir, "odd"))
    sets, members, listing = cat.grant_sets, cat.membership_sets, cat.grant_listing
    for n in (1, 7):
        assert rows_of(reconcile.diff_database_grants(sets.repartition(n))) == rows_of(reconcile.diff_database_grants(sets))
        assert rows_of(reconcile.diff_members(members.repartition(n), cat.org_members)) == rows_of(reconcile.diff_members(members, cat.org_members))
        assert rows_of(exports.current_grants(listing.repartition(n, "privilege"))) == rows_of(exports.current_grants(listing))


names = st.sampled_from(["a", "b", "c", "d"])
edge_sets = st.sets(st.tuples(names, names), max_size=6)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recorded=edge_sets, declared=edge_sets)
def test_applying_the_edge_diff_gives_the_declared_edges(spark, recorded, declared):
    def rows(snapshot, edges):
        return [dict(snapshot=snapshot, kind="role_relationship", address=f"{snapshot}-{p}-{c}", schema_version=1,
                     attributes=json.dumps({"parent_role_name": p, "child_role_name": c})) for p, c in edges]

    if not recorded and not declared:
        return
    changes = reconcile.diff_role_edges(table(spark, "resource_snapshots", rows("state", recorded) + rows("desired", declared))).collect()
    removed = {(r["parent_role_name"], r["child_role_name"]) for r in changes if r["action"] == "remove"}
    added = {(r["parent_role_name"], r["child_role_name"]) for r in changes if r["action"] == "add"}
    assert not removed & added
    assert (recorded - removed) | added == declared
