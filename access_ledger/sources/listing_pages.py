"""Raw HTTP listing responses: deduplication, classification and typed rows per endpoint.

Bodies are parsed once with ``try_parse_json`` into a VARIANT; a body that is not JSON
parses to null instead of failing the job.  Field names match exactly as the service
writes them, so a field spelled in another case reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON shape of each endpoint's body.
ENDPOINT_SHAPES = {"members": "ARRAY", "grants": "ARRAY", "warehouses": "ARRAY", "roles": "OBJECT", "databases": "OBJECT"}

GRANTS_PATH = r"^/v1/warehouses/([^/]+)/namespaces/(.+)/grants$"
DATABASE_PATH = r"^/v1/warehouses/([^/]+)/namespaces/(.+)$"

PAGE_COLUMNS = ("page_id", "endpoint", "request_path", "status", "fetched_at", "body")


def latest_pages(listing_pages: DataFrame) -> DataFrame:
    """One row per ``page_id``: repeated rows once; otherwise the latest fetch, then the larger body."""
    rows = listing_pages.select(*PAGE_COLUMNS)
    others = [c for c in PAGE_COLUMNS if c != "page_id"]
    order = F.struct("fetched_at", F.length("body"), "body")
    return rows.groupBy("page_id").agg(F.max_by(F.struct(*others), order).alias("__p")).select("page_id", "__p.*")


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``outcome`` (``http_error``, ``empty``, ``malformed``, ``parsed``), ``items`` and the parsed ``doc``."""
    parsed = pages.withColumn("doc", F.expr("try_parse_json(body)"))
    shape = F.regexp_extract(F.expr("schema_of_variant(doc)"), r"^([A-Z]+)", 1)
    expected = F.lit(None).cast("string")
    for endpoint, s in ENDPOINT_SHAPES.items():
        expected = F.when(F.col("endpoint") == endpoint, F.lit(s)).otherwise(expected)
    outcome = (
        F.when(F.col("status") != 200, F.lit("http_error")).when(F.col("body").isNull(), F.lit("empty"))
        .when(F.col("doc").isNull() | expected.isNull() | (shape != expected), F.lit("malformed")).otherwise(F.lit("parsed"))
    )
    items = F.when(outcome != "parsed", F.lit(0)).when(shape == "OBJECT", F.lit(1)).otherwise(
        F.size(F.expr("variant_get(doc, '$', 'array<variant>')"))
    )
    return parsed.withColumn("outcome", outcome).withColumn("items", items.cast("bigint"))


def _elements(pages: DataFrame) -> DataFrame:
    """One row per element of a parsed page (the object itself for object bodies), with ``position``."""
    shape = F.regexp_extract(F.expr("schema_of_variant(doc)"), r"^([A-Z]+)", 1)
    arr = F.when(shape == "ARRAY", F.expr("variant_get(doc, '$', 'array<variant>')")).otherwise(F.array(F.col("doc")))
    return pages.select("*", F.posexplode(arr).alias("position", "e")).withColumn("position", F.col("position").cast("int"))


def _get(path: str, dtype: str = "string", var: str = "e") -> Column:
    return F.expr(f"try_variant_get({var}, '{path}', '{dtype}')")


def typed_rows(classified: DataFrame, endpoint: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of one endpoint's parsed pages, keyed by ``page_id`` and ``position``, with the pages' columns ``carried``."""
    kept = ["page_id", "position", *carried]
    pages = classified.filter((F.col("endpoint") == endpoint) & (F.col("outcome") == "parsed"))
    el = _elements(pages)
    if endpoint == "members":
        return el.select(*kept, _get("$.id").alias("id"), _get("$.email").alias("email"))
    if endpoint == "warehouses":
        return el.select(*kept, _get("$.id").alias("id"), _get("$.name").alias("name"), _get("$.region").alias("region"))
    if endpoint == "grants":
        return el.select(
            *kept,
            F.regexp_extract("request_path", GRANTS_PATH, 1).alias("warehouse_id"),
            F.regexp_extract("request_path", GRANTS_PATH, 2).alias("database_name"),
            _get("$.role.id").alias("role_id"), _get("$.role.name").alias("role_name"),
            _get("$.privilege").alias("privilege"), _get("$.withGrant", "boolean").alias("with_grant"),
        ).withColumn("warehouse_id", F.when(F.col("warehouse_id") != "", F.col("warehouse_id"))).withColumn(
            "database_name", F.when(F.col("database_name") != "", F.col("database_name"))
        )
    if endpoint == "roles":
        children = F.expr(
            "transform(try_variant_get(e, '$.children', 'array<variant>'), "
            "c -> named_struct('id', try_variant_get(c, '$.id', 'string'), 'name', try_variant_get(c, '$.name', 'string')))"
        )
        members = F.expr(
            "transform(try_variant_get(e, '$.members', 'array<variant>'), "
            "m -> named_struct('id', try_variant_get(m, '$.id', 'string'), 'email', try_variant_get(m, '$.email', 'string'), "
            "'withAdmin', try_variant_get(m, '$.withAdmin', 'boolean')))"
        )
        return el.select(
            *kept, _get("$.id").alias("id"), _get("$.name").alias("name"),
            children.alias("children"), members.alias("members"),
        )
    if endpoint == "databases":
        return el.select(
            *kept,
            F.when(F.regexp_extract("request_path", DATABASE_PATH, 1) != "", F.regexp_extract("request_path", DATABASE_PATH, 1)).alias("warehouse_id"),
            _get("$.namespace", "array<string>").alias("namespace"),
            _get("$.properties", "map<string,string>").alias("properties"),
        )
    raise ValueError(f"unknown endpoint {endpoint!r}")


def ingest_listing_pages(listing_pages: DataFrame) -> DataFrame:
    """One row per distinct page: ``page_id, endpoint, outcome, items``."""
    return classify_pages(latest_pages(listing_pages)).select("page_id", "endpoint", "outcome", "items")


def quarantined_pages(classified: DataFrame) -> DataFrame:
    """Pages that did not parse, with their reason and raw text kept for inspection."""
    return classified.filter(F.col("outcome") != "parsed").select(*PAGE_COLUMNS, F.col("outcome").alias("reason"))


def expand_listing_grants(listing_pages: DataFrame) -> DataFrame:
    """One row per element of each grant page that is a JSON array (status 200)."""
    pages = classify_pages(latest_pages(listing_pages).filter((F.col("endpoint") == "grants") & (F.col("status") == 200)))
    pages = pages.filter(F.col("outcome") == "parsed")
    return typed_rows(pages, "grants").select(
        F.col("page_id").cast("bigint"), "position", "warehouse_id", "database_name", "role_id", "role_name", "privilege", "with_grant"
    )


def read_listing(spark, path: str, endpoint: str, request_path: str | None = None):
    """Read raw listing responses saved as files, one JSON document per line.

    Returns ``(rows, quarantine)``: the endpoint's typed rows keyed by ``page_id`` (a hash
    of the file name and the line, stable across reruns) and ``position``, and the lines
    that are not JSON of the endpoint's shape, with their reason.  A line's fetch time and
    status are not in the file, so every line counts as a successful response.
    """
    if endpoint not in ENDPOINT_SHAPES:
        raise ValueError(f"unknown endpoint {endpoint!r}")
    raw = spark.read.text(path).select(F.input_file_name().alias("__file"), F.col("value").alias("body"))
    lines = raw.select(
        F.xxhash64("__file", "body").alias("page_id"), F.lit(endpoint).alias("endpoint"),
        F.lit(request_path).cast("string").alias("request_path"), F.lit(200).alias("status"),
        F.lit(None).cast("timestamp").alias("fetched_at"), "body",
    )
    classified = classify_pages(lines)
    return typed_rows(classified, endpoint), quarantined_pages(classified)
