"""Where databases keep their files."""

from itertools import product

from access_ledger.operators import locations
from tests.frames import at, table


def findings(spark, databases, buckets=(("w", "b"),)):
    """The findings of ``(database id, location, minute)`` rows in the warehouse ``w``."""
    rows = [dict(pos=i, warehouse_id="w", database_id=d, properties={} if x is None else {"location": x}, listed_at=at(m))
            for i, (d, x, m) in enumerate(databases)]
    warehouses = table(spark, "warehouse_listing", [dict(pos=i, warehouse_id=w, storage_profile_id=b) for i, (w, b) in enumerate(buckets)])
    profiles = table(spark, "storage_profiles", [dict(profile_id=b, s3_bucket_name=b) for b in {b for _, b in buckets}])
    found = locations.location_findings(
        locations.database_locations(table(spark, "namespace_listing", rows)), locations.warehouse_buckets(warehouses, profiles)
    )
    return sorted((r.database_id, r.finding, r.other_database_id or "") for r in found.collect())


def test_a_location_belongs_in_a_bucket_of_its_warehouse(spark):
    databases = [("home", "s3://b/x", 1), ("top", "s3://c//", 1), ("longer", "s3://bb/x", 1), ("case", "s3://B/x", 1), ("none", None, 1)]
    assert findings(spark, databases, [("w", "b"), ("w", "c")]) == [
        ("case", "other_bucket", ""), ("longer", "other_bucket", ""), ("none", "no_location", ""),
    ]
    assert findings(spark, databases[3:], [("v", "b")]) == [("case", "no_bucket", ""), ("none", "no_location", "")]


def test_the_latest_listing_counts(spark):
    assert findings(spark, [("d", "s3://b/x", 5), ("d", "s3://other/x", 1), ("e", "s3://other/y", 3), ("e", "s3://b/y", 3)]) == []
    assert findings(spark, [("d", "s3://b/x", 1), ("d", None, 5)]) == [("d", "no_location", "")]


def test_the_inner_database_overlaps(spark):
    databases = [("outer", "s3://b/x/", 1), ("inner", "s3://b/x/y/z", 1), ("beside", "s3://b/xy", 1), ("p", "s3://b/q", 1), ("q", "s3://b/q//", 1)]
    assert findings(spark, databases) == [("inner", "overlap", "outer"), ("p", "overlap", "q"), ("q", "overlap", "p")]


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    paths = ["".join(p) for n in range(1, 5) for p in product("ab/", repeat=n)]
    places = {str(i): ("s3://b/" + p).rstrip("/") for i, p in enumerate(paths)}
    want = sorted((i, "overlap", j) for i, a in places.items() for j, b in places.items() if i != j and (a == b or a.startswith(b + "/")))
    assert findings(spark, [(i, p, 1) for i, p in places.items()]) == want
