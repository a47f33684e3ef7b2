"""Build small export tables with their declared schemas; absent columns are null."""

from __future__ import annotations

import datetime as dt

from access_ledger.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def grant_set(snapshot, address, role_id, warehouse_id, database_id, privileges, with_grant, scope="database", version=1, **extra):
    row = dict(snapshot=snapshot, address=address, scope=scope, schema_version=version, role_id=role_id,
               warehouse_id=warehouse_id, database_id=database_id, privileges=privileges, privileges_with_grant=with_grant)
    row.update(extra)
    return row


def listed_grant(warehouse_id, database_id, role_id, privilege, with_grant, minute=0, scope="database", role_name=None):
    return dict(warehouse_id=warehouse_id, database_id=database_id, scope=scope, role=(role_id, role_name or f"name-{role_id}"),
                privilege=privilege, withGrant=with_grant, fetched_at=at(minute))


def collect(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
