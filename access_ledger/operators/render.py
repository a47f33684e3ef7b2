"""Rendered documents: storage access policies and compute-cluster configurations.

Documents are built as structs and serialised with ``to_json``, so every value is
escaped (a quote in a bucket name still yields valid JSON) and nothing is spliced into
template text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_ledger.operators.resolve import requests_of, warehouse_matches

# Policy language versions and the actions each storage policy allows.
POLICY_VERSION = "2012-10-17"
TRUST_POLICY_VERSION = "2008-10-17"
READ_WRITE_BUCKET_ACTIONS = ("s3:ListBucket", "s3:GetBucketLocation", "s3:GetBucketNotification", "s3:PutBucketNotification")
READ_WRITE_OBJECT_ACTIONS = ("s3:PutObject", "s3:GetObject", "s3:DeleteObject", "s3:PutObjectAcl", "s3:AbortMultipartUpload")
READ_ONLY_BUCKET_ACTIONS = ("s3:ListBucket", "s3:GetBucketLocation", "s3:GetBucketNotification")
READ_ONLY_OBJECT_ACTIONS = ("s3:GetObject",)
TRUST_ACTIONS = ("sts:AssumeRole", "sts:TagSession")

# Cluster configuration of an Iceberg REST catalog, keyed by the catalog name.
ICEBERG_CATALOG_CLASS = "org.apache.iceberg.spark.SparkCatalog"
ICEBERG_REST_CATALOG = "org.apache.iceberg.rest.RESTCatalog"
ICEBERG_EXTENSIONS = "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions"


def _strings(values) -> F.Column:
    return F.array(*[F.lit(v) for v in values])


def _statement(actions, resource) -> F.Column:
    return F.struct(F.lit("Allow").alias("Effect"), _strings(actions).alias("Action"), resource.alias("Resource"))


def _storage_policy(bucket, bucket_actions, object_actions) -> F.Column:
    bucket_arn = F.concat(F.lit("arn:aws:s3:::"), bucket)
    object_arn = F.concat(F.lit("arn:aws:s3:::"), bucket, F.lit("/*"))
    return F.to_json(F.struct(
        F.lit(POLICY_VERSION).alias("Version"),
        F.array(_statement(bucket_actions, bucket_arn), _statement(object_actions, object_arn)).alias("Statement"),
    ))


def trust_policy(organization_id: str, trusted_account: str, signer_role_prefix: str) -> F.Column:
    """The document that lets the service's signer roles assume a storage role."""
    principal = F.struct(F.lit(f"arn:aws:iam::{trusted_account}:root").alias("AWS"))
    condition = F.struct(
        F.struct(F.lit(organization_id).alias("sts:ExternalId")).alias("StringEquals"),
        F.struct(F.lit(f"arn:aws:iam::{trusted_account}:role/{signer_role_prefix}*").alias("aws:PrincipalArn")).alias("ArnLike"),
    )
    statement = F.struct(
        F.lit("Allow").alias("Effect"), principal.alias("Principal"), _strings(TRUST_ACTIONS).alias("Action"), condition.alias("Condition")
    )
    return F.to_json(F.struct(F.lit(TRUST_POLICY_VERSION).alias("Version"), F.array(statement).alias("Statement")))


def render_access_policies(
    catalog_requests: DataFrame, organization_id: str, trusted_account: str, signer_role_prefix: str
) -> DataFrame:
    """Per distinct requested bucket: read-write, read-only and trust policy documents.

    The trust policy lets ``trusted_account``'s roles named ``signer_role_prefix*`` assume
    the storage role when the external id equals ``organization_id``.
    """
    buckets = requests_of(catalog_requests, "render", "access_policy").select(F.col("name").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return buckets.select(
        "id",
        _storage_policy(F.col("id"), READ_WRITE_BUCKET_ACTIONS, READ_WRITE_OBJECT_ACTIONS).alias("read_write_policy"),
        _storage_policy(F.col("id"), READ_ONLY_BUCKET_ACTIONS, READ_ONLY_OBJECT_ACTIONS).alias("read_only_policy"),
        trust_policy(organization_id, trusted_account, signer_role_prefix).alias("trust_policy"),
    )


def compute_config(name: F.Column, region: F.Column, uri_template: str) -> F.Column:
    """The two-part cluster configuration for catalog ``name`` as JSON text."""
    prefix = F.concat(F.lit("spark.sql.catalog."), name)
    uri = F.replace(F.lit(uri_template), F.lit("{region}"), region)
    spark_props = F.create_map(
        prefix, F.lit(ICEBERG_CATALOG_CLASS),
        F.concat(prefix, F.lit(".catalog-impl")), F.lit(ICEBERG_REST_CATALOG),
        F.concat(prefix, F.lit(".rest.sigv4-enabled")), F.lit("true"),
        F.concat(prefix, F.lit(".uri")), uri,
        F.concat(prefix, F.lit(".warehouse")), name,
        F.lit("spark.sql.defaultCatalog"), name,
        F.lit("spark.sql.extensions"), F.lit(ICEBERG_EXTENSIONS),
    )
    iceberg = F.struct(F.lit("iceberg-defaults").alias("Classification"), F.create_map(F.lit("iceberg.enabled"), F.lit("true")).alias("Properties"))
    spark_defaults = F.struct(F.lit("spark-defaults").alias("Classification"), spark_props.alias("Properties"))
    return F.to_json(F.array(iceberg, spark_defaults))


def render_compute_configs(catalog_requests: DataFrame, warehouse_listing: DataFrame, uri_template: str) -> DataFrame:
    """Resolve each compute-config request's warehouse and render its configuration.

    Status ``ok``, ``not_found`` or ``no_region``; ``config`` is null unless ``ok``.
    ``uri_template`` has ``{region}`` where the region goes.
    """
    req = requests_of(catalog_requests, "render", "compute_config")
    m = warehouse_matches(req, warehouse_listing)
    status = F.when(F.col("match").isNull(), F.lit("not_found")).when(F.col("match.region").isNull(), F.lit("no_region")).otherwise(F.lit("ok"))
    config = compute_config(F.col("match.name"), F.col("match.region"), uri_template)
    return m.select(
        "request_id", F.col("match.warehouse_id").alias("warehouse_id"), F.col("match.name").alias("warehouse_name"),
        F.col("match.region").alias("region"), status.alias("status"), F.when(status == "ok", config).alias("config"),
    )
