"""Storage profiles reconciled in one go, and what machine identities may do."""

import json
import os

from access_ledger.operators import profiles, refresh
from access_ledger.sources.tables import Catalog
from tests.frames import collect, table

# Organization, account and role prefix are made up for the test.
PARAMETERS = ("org-1", "123456789012", "signer-")


def row(snapshot, address, text=None, kind="storage_profile", **attributes):
    return dict(snapshot=snapshot, kind=kind, address=address, schema_version=1, attributes=text or json.dumps(attributes))


def test_actions_follow_the_refreshed_values(spark):
    declared = dict(region="eu", s3_bucket_name="b", role_arn="arn")
    rows = [
        row("state", "same", id="1", region="old", s3_bucket_name="b", role_arn="arn"), row("desired", "same", **declared), row("desired", "same", **declared),
        row("state", "other", id="1", **declared), row("desired", "other", region="us", s3_bucket_name="new"),
        row("state", "unlisted", id="9", **declared), row("desired", "unlisted", **declared), row("desired", "made", **declared), row("state", "gone", id="1", **declared),
        row("state", "broken", '{"id": "1"'), row("desired", "broken", **declared), row("state", "half", id="1", **declared), row("desired", "half", "[]"),
        row("desired", "nothing", '"text"'),
    ]
    snapshots = table(spark, "resource_snapshots", rows)
    listed = table(spark, "storage_profiles", [dict(profile_id="1", region="eu", s3_bucket_name="b", role_arn="arn", external_id="x")])
    refreshed = refresh.refresh_storage_profiles(snapshots, listed)
    planned = profiles.plan_storage_profiles(snapshots, refreshed, *PARAMETERS)
    got = {r.address: (r.action, r.changed, r.status, r.region, r.external_id, r.bucket) for r in planned.collect()}
    assert got == {
        "same": ("noop", [], "drifted", "eu", "x", "b"), "other": ("unsupported", ["region", "role_arn", "s3_bucket_name"], "drifted", "eu", "x", "new"),
        "unlisted": ("error", [], "error", "eu", None, "b"), "made": ("create", [], None, None, None, "b"), "gone": ("delete", [], "drifted", "eu", "x", "b"),
        "broken": ("invalid", [], None, None, None, "b"), "half": ("invalid", [], "drifted", "eu", "x", "b"), "nothing": ("invalid", [], None, None, None, None),
    }
    policies = {r.address: r.trust_policy for r in planned.collect()}
    assert policies.pop("nothing") is None and all("org-1" in json.dumps(json.loads(p)) for p in policies.values())
    nxt = profiles.refreshed_profile_state(snapshots, refreshed)
    assert nxt.columns == snapshots.columns and nxt.count() == 6
    again = refresh.refresh_storage_profiles(nxt, listed)
    assert {(r.address, r.status) for r in again.collect()} == {(a, "unchanged") for a in ("same", "other", "gone", "half")} | {("unlisted", "error")}


def test_refreshed_profiles_stay_as_they_are(spark, data_dir):
    cat = Catalog(spark, os.path.join(data_dir, "sf0.001"))
    refreshed = refresh.refresh_storage_profiles(cat.resource_snapshots, cat.storage_profiles)
    nxt = profiles.refreshed_profile_state(cat.resource_snapshots, refreshed)
    assert refresh.refresh_storage_profiles(nxt, cat.storage_profiles).filter("status = 'drifted'").isEmpty()
