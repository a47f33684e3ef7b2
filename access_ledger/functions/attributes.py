"""Typed reading of resource attribute documents (one JSON object per row).

The text is parsed once into a VARIANT with ``try_parse_json``; JSON types are then
checked exactly with ``schema_of_variant`` and values read with ``try_variant_get``.
A row's ``reason`` is null when it is a JSON object whose known attributes all have
their declared JSON types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Attributes of every managed resource kind.  All are JSON strings except
# ``force_destroy``, which is a JSON boolean.
KIND_ATTRIBUTES: dict[str, tuple[str, ...]] = {
    "storage_profile": ("id", "region", "s3_bucket_name", "role_arn", "external_id"),
    "warehouse": ("id", "name", "storage_profile"),
    "database": ("id", "warehouse_id", "name", "location"),
    "role": ("id", "name", "force_destroy"),
    "role_relationship": ("parent_role_name", "child_role_name"),
    "service_account": ("id", "name", "role_id", "credential_key"),
    "role_mapping": ("id", "name", "role_id", "aws_role_arn"),
}
BOOLEAN_ATTRIBUTES = frozenset({"force_destroy"})
ALL_ATTRIBUTES: tuple[str, ...] = tuple(dict.fromkeys(a for attrs in KIND_ATTRIBUTES.values() for a in attrs))

# Attributes the service computes; declared rows omit them and diffs ignore them.
COMPUTED_ATTRIBUTES: dict[str, tuple[str, ...]] = {
    "storage_profile": ("id", "external_id"),
    "warehouse": ("id",),
    "database": ("id", "location"),
    "role": ("id",),
    "role_relationship": (),
    "service_account": ("id", "credential_key"),
    "role_mapping": ("id", "name"),
}

# Attributes a declared resource must carry.
REQUIRED_ATTRIBUTES: dict[str, tuple[str, ...]] = {
    "storage_profile": ("region", "s3_bucket_name", "role_arn"),
    "warehouse": ("name", "storage_profile"),
    "database": ("warehouse_id", "name"),
    "role": ("name",),
    "role_relationship": ("parent_role_name", "child_role_name"),
    "service_account": ("name", "role_id"),
    "role_mapping": ("role_id", "aws_role_arn"),
}

# What a change to each declared attribute forces: replace the object, update it in
# place, or nothing possible (the service cannot change it).
CHANGE_RULES: dict[str, dict[str, str]] = {
    "storage_profile": {"region": "unsupported", "s3_bucket_name": "unsupported", "role_arn": "unsupported"},
    "warehouse": {"name": "unsupported", "storage_profile": "unsupported"},
    "database": {"warehouse_id": "replace", "name": "replace"},
    "role": {"name": "update", "force_destroy": "update"},
    "role_relationship": {"parent_role_name": "replace", "child_role_name": "replace"},
    "service_account": {"name": "unsupported", "role_id": "unsupported"},
    "role_mapping": {"role_id": "unsupported", "aws_role_arn": "unsupported"},
}

_VARIANT = "__v"


def _field(name: str) -> Column:
    return F.expr(f"variant_get({_VARIANT}, '$.{name}', 'variant')")


def _json_type(name: str) -> Column:
    """JSON type of attribute ``name``: STRING, BOOLEAN, VOID (JSON null), ... or null when absent."""
    return F.expr(f"schema_of_variant(variant_get({_VARIANT}, '$.{name}', 'variant'))")


def _bad_type(kind: str) -> Column:
    conds = []
    for a in KIND_ATTRIBUTES[kind]:
        ok = "BOOLEAN" if a in BOOLEAN_ATTRIBUTES else "STRING"
        t = _json_type(a)
        conds.append(t.isNotNull() & ~t.isin(ok, "VOID"))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def parse_attributes(df: DataFrame, text: str = "attributes", kind: str = "kind") -> DataFrame:
    """Add ``reason`` (null when valid) and one typed column per known attribute.

    Reasons, in the order they are checked: ``not_json``, ``not_object``, ``bad_type``
    (a known attribute of the kind has the wrong JSON type), ``unknown_kind``.
    Absent attributes and JSON nulls both read as SQL null.
    """
    v = F.expr(f"try_parse_json({text})")
    with_v = df.withColumn(_VARIANT, v)
    bad = F.lit(False)
    for k in KIND_ATTRIBUTES:
        bad = F.when(F.col(kind) == k, _bad_type(k)).otherwise(bad)
    reason = (
        F.when(F.col(_VARIANT).isNull(), F.lit("not_json"))
        .when(~F.expr(f"schema_of_variant({_VARIANT})").startswith("OBJECT"), F.lit("not_object"))
        .when(bad, F.lit("bad_type"))
        .when(~F.col(kind).isin(*KIND_ATTRIBUTES), F.lit("unknown_kind"))
    )
    cols = [reason.alias("reason")]
    for a in ALL_ATTRIBUTES:
        dtype = "boolean" if a in BOOLEAN_ATTRIBUTES else "string"
        cols.append(F.expr(f"try_variant_get({_VARIANT}, '$.{a}', '{dtype}')").alias(a))
    return with_v.select("*", *cols).drop(_VARIANT)


def attributes_object(kind_col: str = "kind") -> Column:
    """``to_json`` of the known attributes of the row's kind; nulls are left out."""
    fields = []
    for a in ALL_ATTRIBUTES:
        owners = [k for k, attrs in KIND_ATTRIBUTES.items() if a in attrs]
        fields.append(F.when(F.col(kind_col).isin(*owners), F.col(a)).alias(a))
    return F.to_json(F.struct(*fields))
