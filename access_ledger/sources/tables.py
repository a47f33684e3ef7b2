"""Declared schemas of the catalog exports and a reader that enforces them.

Each export is one Parquet table ``<root>/<name>.parquet``.  Reading with a declared
schema keeps column types stable whatever the writer inferred, and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
TS = T.TimestampType()
L = T.LongType()
I = T.IntegerType()
STRINGS = T.ArrayType(S)


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


ROLE_REF = _fields(("id", S), ("name", S))
ROLE_MEMBER = _fields(("id", S), ("email", S), ("withAdmin", B))

SCHEMAS: dict[str, T.StructType] = {
    "storage_profiles": _fields(
        ("profile_id", S), ("region", S), ("s3_bucket_name", S), ("role_arn", S),
        ("external_id", S), ("organization_id", S), ("account_id", S),
    ),
    "warehouse_listing": _fields(
        ("pos", L), ("warehouse_id", S), ("name", S), ("storage_profile_id", S),
        ("region", S), ("organization_id", S),
    ),
    "namespace_listing": _fields(
        ("pos", L), ("warehouse_id", S), ("database_id", S), ("namespace", STRINGS),
        ("properties", T.MapType(S, S)), ("listed_at", TS),
    ),
    "migrated_namespaces": _fields(
        ("pos", L), ("warehouse_id", S), ("database_id", S), ("namespace", STRINGS),
        ("properties", T.MapType(S, S)), ("listed_at", TS),
    ),
    "org_members": _fields(
        ("pos", L), ("member_id", S), ("email", S), ("display_name", S), ("listed_at", TS),
    ),
    "role_docs": _fields(
        ("pos", L), ("role_id", S), ("name", S), ("children", T.ArrayType(ROLE_REF)),
        ("members", T.ArrayType(ROLE_MEMBER)), ("fetched_at", TS),
    ),
    "grant_listing": _fields(
        ("warehouse_id", S), ("database_id", S), ("scope", S), ("role", ROLE_REF),
        ("privilege", S), ("withGrant", B), ("fetched_at", TS),
    ),
    "grant_sets": _fields(
        ("snapshot", S), ("address", S), ("scope", S), ("schema_version", I), ("grant_id", S),
        ("role_id", S), ("role_name", S), ("warehouse_id", S), ("database_id", S),
        ("database_name", S), ("privileges", STRINGS), ("privileges_with_grant", STRINGS),
    ),
    "membership_sets": _fields(
        ("snapshot", S), ("address", S), ("role_name", S), ("admin_members", STRINGS),
        ("members", STRINGS),
    ),
    "resource_snapshots": _fields(
        ("snapshot", S), ("kind", S), ("address", S), ("schema_version", I), ("attributes", S),
    ),
    "catalog_requests": _fields(
        ("request_id", L), ("action", S), ("kind", S), ("id", S), ("name", S),
        ("warehouse_id", S), ("import_id", S), ("requested_at", TS),
    ),
    "refactor_snapshots": _fields(
        ("snapshot", S), ("kind", S), ("address", S), ("schema_version", I), ("attributes", S),
    ),
    "declared_role_edges": _fields(("edge_id", L), ("parent_role_name", S), ("child_role_name", S)),
    "render_settings": _fields(("setting", S), ("value", S)),
    "listing_pages": _fields(
        ("page_id", L), ("endpoint", S), ("request_path", S), ("status", I),
        ("fetched_at", TS), ("body", S),
    ),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read export ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Catalog:
    """Lazy access to every export under one folder: ``Catalog(spark, root).grant_sets``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
