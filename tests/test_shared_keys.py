"""Grant keys that several addresses manage."""

from access_ledger.operators import reconcile

COLUMNS = (
    "snapshot string, address string, scope string, schema_version int, warehouse_id string, database_id string, "
    "role_id string, privileges array<string>, privileges_with_grant array<string>"
)


def test_contested_labels_are_those_some_holder_does_not_declare(spark):
    rows = [
        ("desired", "a", "warehouse", 1, "w", None, "r", ["READ", "WRITE", None], None),
        ("desired", "b", "warehouse", 1, "w", None, "r", ["READ"], ["READ"]),
        ("desired", "b", "warehouse", 1, "w", None, "r", ["READ"], ["READ"]),
        ("state", "a", "database", 1, "w", "d", "r", ["OLD"], None),
        ("desired", "c", "database", 1, "w", "d", "r", ["NEW"], []),
        ("desired", "d", "database", 1, "w", "d2", "r", ["NEW"], []),
        ("state", "e", "database", 0, "w", "d2", "r", ["NEW"], []),
    ]
    got = sorted(tuple(r) for r in reconcile.shared_grant_keys(spark.createDataFrame(rows, COLUMNS)).collect())
    assert got == [
        ("database", "w", "d", "r", ["a", "c"], ["NEW"], []),
        ("warehouse", "w", None, "r", ["a", "b"], ["WRITE"], ["READ"]),
    ]
