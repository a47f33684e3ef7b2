import json

from access_ledger.operators import render, resolve, validate
from tests.frames import at, collect, table

WAREHOUSES = [
    dict(pos=1, warehouse_id="w1", name="core", region="us-east-1", organization_id="o"),
    dict(pos=2, warehouse_id="w2", name="core", region="eu-west-1", organization_id="o"),
    dict(pos=3, warehouse_id="w3", name="", region="us-west-2", organization_id="o"),
    dict(pos=4, warehouse_id="w4", name="Core", region=None, organization_id="o"),
]


def req(request_id, action, kind, **kw):
    return dict(request_id=request_id, action=action, kind=kind, requested_at=at(0), **kw)


def test_warehouse_lookup_rules(spark):
    requests = table(spark, "catalog_requests", [
        req(1, "lookup", "warehouse", name="core"),
        req(2, "lookup", "warehouse", id="w2", name="Core"),
        req(3, "lookup", "warehouse", name=""),
        req(4, "lookup", "warehouse", name="core "),
        req(5, "lookup", "warehouse"),
    ])
    got = collect(resolve.lookup_warehouses(requests, table(spark, "warehouse_listing", WAREHOUSES)), "request_id", "warehouse_id", "status")
    assert got == [(1, "w1", "found"), (2, "w2", "found"), (3, None, "not_found"), (4, None, "not_found"), (5, None, "not_found")]
    conflicts = collect(validate.warehouse_name_conflicts(table(spark, "warehouse_listing", WAREHOUSES)))
    assert conflicts == [("core", ["w1", "w2"], "w1")]


def test_import_id_formats(spark):
    # Made-up ids, some deliberately malformed.
    u = "0f8fad5b-d9cb-469f-a165-70867728950e"
    requests = table(spark, "catalog_requests", [
        req(1, "import", "role_relationship", import_id="a/b/c"),
        req(2, "import", "role_relationship", import_id="a"),
        req(3, "import", "database", import_id=f"{u}/{{{u.upper()}}}"),
        req(4, "import", "database", import_id=f"urn:uuid:{u}/{u.replace('-', '')}"),
        req(5, "import", "database", import_id=f"{u}/not-a-uuid"),
        req(6, "import", "database_grants", import_id=f"{u}/{u}/ops/team"),
        req(7, "import", "database_grants", import_id=f"{u}/{u}/missing"),
        req(8, "import", "role_mapping", import_id="x"),
        req(9, "import", "storage_profile", import_id="bucket-a"),
        req(10, "import", "role", import_id=""),
    ])
    docs = table(spark, "role_docs", [dict(pos=1, role_id="rid", name="ops/team", children=[], members=[], fetched_at=at(0))])
    profiles = table(spark, "storage_profiles", [dict(profile_id="p1", region="r", s3_bucket_name="bucket-a", role_arn="a", organization_id="o")])
    got = {r["request_id"]: (r["parts"], r["status"], r["resolved_id"]) for r in resolve.resolve_import_requests(requests, docs, profiles).collect()}
    assert got[1] == (["a", "b/c"], "ok", None)
    assert got[2][1] == "malformed"
    assert got[3][1] == "ok" and got[4][1] == "ok" and got[5][1] == "malformed"
    assert got[6] == ([u, u, "ops/team"], "ok", "rid")
    assert got[7][1] == "not_found"
    assert got[8][1] == "not_importable"
    assert got[9] == (["bucket-a"], "ok", "p1")
    assert got[10][1] == "malformed"


def test_access_policies_escape_values(spark):
    # The bucket, organization, account and role prefix are made up for the test.
    requests = table(spark, "catalog_requests", [req(1, "render", "access_policy", name='bucket"quote'), req(2, "render", "access_policy", name='bucket"quote')])
    rows = render.render_access_policies(requests, "org-1", "123456789012", "signer-").collect()
    assert len(rows) == 1
    rw = json.loads(rows[0]["read_write_policy"])
    assert rw["Version"] == "2012-10-17"
    assert rw["Statement"][0]["Resource"] == 'arn:aws:s3:::bucket"quote'
    assert rw["Statement"][1]["Resource"] == 'arn:aws:s3:::bucket"quote/*'
    ro = json.loads(rows[0]["read_only_policy"])
    assert ro["Statement"][1]["Action"] == ["s3:GetObject"]
    trust = json.loads(rows[0]["trust_policy"])
    cond = trust["Statement"][0]["Condition"]
    assert trust["Version"] == "2008-10-17"
    assert cond["StringEquals"]["sts:ExternalId"] == "org-1"
    assert cond["ArnLike"]["aws:PrincipalArn"] == "arn:aws:iam::123456789012:role/signer-*"


def test_compute_configs(spark):
    requests = table(spark, "catalog_requests", [
        req(1, "render", "compute_config", name="core"), req(2, "render", "compute_config", name="Core"),
        req(3, "render", "compute_config", name="nope"),
    ])
    got = {r["request_id"]: r for r in render.render_compute_configs(requests, table(spark, "warehouse_listing", WAREHOUSES), "https://{region}.catalog.test/ws").collect()}
    assert got[2]["status"] == "no_region" and got[2]["config"] is None
    assert got[3]["status"] == "not_found"
    config = json.loads(got[1]["config"])
    assert config[0] == {"Classification": "iceberg-defaults", "Properties": {"iceberg.enabled": "true"}}
    props = config[1]["Properties"]
    assert props["spark.sql.catalog.core.uri"] == "https://us-east-1.catalog.test/ws"
    assert props["spark.sql.defaultCatalog"] == "core" and len(props) == 7
