"""Plan checks: batch operators stay in the JVM and never build Cartesian products."""

import os

import pytest

from access_ledger.operators import exports, history, reconcile
from access_ledger.sources.tables import Catalog

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grant_diff_prunes_columns_and_pushes_filters(spark, data_dir):
    plan = physical_plan(reconcile.diff_database_grants(Catalog(spark, os.path.join(data_dir, "sf0.01")).grant_sets))
    assert "PushedFilters: [IsNotNull(scope), IsNotNull(schema_version), EqualTo(scope,database)" in plan
    assert "role_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_current_grants_combine_before_the_window(spark, data_dir):
    plan = physical_plan(exports.current_grants(Catalog(spark, os.path.join(data_dir, "sf0.01")).grant_listing))
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert plan.index("Window") < plan.index("HashAggregate")


def test_reconcile_restricts_the_export_to_managed_keys_before_the_window(spark, data_dir):
    cat = Catalog(spark, os.path.join(data_dir, "sf0.01"))
    state_keys = cat.grant_sets.filter("snapshot = 'state' AND schema_version = 1 AND scope = 'database'").select(
        "address", "warehouse_id", "database_id", "role_id"
    )
    plan = physical_plan(exports.current_grants(cat.grant_listing, scope="database", keys=state_keys))
    below_window = plan[plan.index("Window"):]
    assert "LeftSemi" in below_window, plan
    assert not [f for f in FORBIDDEN if f in plan], plan


@pytest.mark.parametrize("view", [exports.current_grants, history.grant_history])
def test_grants_of_a_fetch_are_shuffled_in_one_row(spark, data_dir, view):
    plan = physical_plan(view(Catalog(spark, os.path.join(data_dir, "sf0.01")).grant_listing))
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2 and not [line for line in shuffles if "privilege" in line], plan


def test_rows_of_a_busy_role_are_looked_through_in_parts(spark, data_dir):
    cat = Catalog(spark, os.path.join(data_dir, "sf0.01"))
    plan = physical_plan(reconcile.grants_without_role_document(cat.grant_listing, cat.role_docs))
    assert [line for line in plan.split("\n") if "Join" in line and "part#" in line], plan
