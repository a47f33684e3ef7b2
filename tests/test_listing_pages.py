from access_ledger.sources import listing_pages as pages
from tests.frames import at, collect, table

# Made-up raw responses, including broken ones, for the tests.
PAGES = [
    dict(page_id=1, endpoint="members", request_path="/v1/members", status=200, fetched_at=at(0),
         body='[{"id": "m1", "email": "a@x"}, {"id": "m2", "Email": "b@x"}]'),
    dict(page_id=2, endpoint="members", request_path="/v1/members", status=404, fetched_at=at(0), body=None),
    dict(page_id=3, endpoint="roles", request_path="/v1/roles/r", status=502, fetched_at=at(0), body="<html>bad gateway</html>"),
    dict(page_id=4, endpoint="roles", request_path="/v1/roles/r", status=200, fetched_at=at(0), body='{"id": "r", "name": "r", "children": [], "members": [{"id": "m1", "email": "a@x", "withAdmin": true}]}'),
    dict(page_id=5, endpoint="grants", request_path="/v1/warehouses/w1/namespaces/db/grants", status=200, fetched_at=at(0),
         body='[{"role": {"id": "r", "name": "n"}, "privilege": "LIST_TABLES", "withGrant": false}, {"privilege": "X"}]'),
    dict(page_id=6, endpoint="warehouses", request_path="/v1/warehouses", status=200, fetched_at=at(0), body='[{"id": "w1", "name": "core"'),
    dict(page_id=7, endpoint="databases", request_path="/v1/warehouses/w1/namespaces/db", status=200, fetched_at=at(0), body='[]'),
    dict(page_id=8, endpoint="members", request_path="/v1/members", status=200, fetched_at=at(0), body="[]"),
    dict(page_id=8, endpoint="members", request_path="/v1/members", status=200, fetched_at=at(5), body='[{"id": "m9", "email": "z@x"}]'),
    dict(page_id=8, endpoint="members", request_path="/v1/members", status=200, fetched_at=at(5), body='[{"id": "m9", "email": "z@x"}]'),
]


def test_outcomes_and_items(spark):
    got = collect(pages.ingest_listing_pages(table(spark, "listing_pages", PAGES)))
    assert got == [
        (1, "members", "parsed", 2), (2, "members", "http_error", 0), (3, "roles", "http_error", 0), (4, "roles", "parsed", 1),
        (5, "grants", "parsed", 2), (6, "warehouses", "malformed", 0), (7, "databases", "malformed", 0), (8, "members", "parsed", 1),
    ]


def test_typed_rows_keep_exact_field_names(spark):
    classified = pages.classify_pages(pages.latest_pages(table(spark, "listing_pages", PAGES)))
    members = collect(pages.typed_rows(classified, "members"), "page_id", "position", "id", "email")
    assert members == [(1, 0, "m1", "a@x"), (1, 1, "m2", None), (8, 0, "m9", "z@x")]
    grants = collect(pages.expand_listing_grants(table(spark, "listing_pages", PAGES)))
    assert grants == [(5, 0, "w1", "db", "r", "n", "LIST_TABLES", False), (5, 1, "w1", "db", None, None, "X", None)]
    roles = pages.typed_rows(classified, "roles").collect()
    assert roles[0]["members"][0]["withAdmin"] is True


def test_read_listing_files(spark, tmp_path):
    # Made-up member listing responses, one per line, one of them cut short.
    (tmp_path / "members.jsonl").write_text(
        '[{"id": "m1", "email": "a@x"}, {"id": "m2", "email": "b@x"}]\n[{"id": "m3", "email": "c@x"}]\n[{"id": "m4"\n'
    )
    rows, quarantine = pages.read_listing(spark, str(tmp_path / "members.jsonl"), "members")
    assert sorted((r["id"], r["email"]) for r in rows.collect()) == [("m1", "a@x"), ("m2", "b@x"), ("m3", "c@x")]
    assert [r["reason"] for r in quarantine.collect()] == ["malformed"]
    again, _ = pages.read_listing(spark, str(tmp_path / "members.jsonl"), "members")
    assert sorted(r["page_id"] for r in rows.collect()) == sorted(r["page_id"] for r in again.collect())


def test_read_listing_grant_files_take_keys_from_the_request_path(spark, tmp_path):
    # A made-up grant listing response.
    (tmp_path / "grants.jsonl").write_text('[{"role": {"id": "r1", "name": "ops"}, "privilege": "LIST_TABLES", "withGrant": true}]\n')
    rows, quarantine = pages.read_listing(spark, str(tmp_path / "grants.jsonl"), "grants", "/v1/warehouses/w9/namespaces/sales/grants")
    got = [(r["warehouse_id"], r["database_name"], r["role_id"], r["privilege"], r["with_grant"]) for r in rows.collect()]
    assert got == [("w9", "sales", "r1", "LIST_TABLES", True)]
    assert quarantine.count() == 0
