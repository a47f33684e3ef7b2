-- Resource rows whose attribute text is not a JSON object of the kind's schema, first failing check wins.
WITH r AS (SELECT DISTINCT snapshot, kind, address, schema_version, attributes FROM resource_snapshots),
t AS (
    SELECT *,
        CASE WHEN json_valid(attributes) THEN json_type(attributes) END AS doc_type,
        CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT' THEN list_filter([
            CASE WHEN kind IN ('storage_profile', 'warehouse', 'database', 'role', 'service_account', 'role_mapping') THEN json_type(attributes, '$.id') END,
            CASE WHEN kind IN ('storage_profile') THEN json_type(attributes, '$.region') END,
            CASE WHEN kind IN ('storage_profile') THEN json_type(attributes, '$.s3_bucket_name') END,
            CASE WHEN kind IN ('storage_profile') THEN json_type(attributes, '$.role_arn') END,
            CASE WHEN kind IN ('storage_profile') THEN json_type(attributes, '$.external_id') END,
            CASE WHEN kind IN ('warehouse', 'database', 'role', 'service_account', 'role_mapping') THEN json_type(attributes, '$.name') END,
            CASE WHEN kind IN ('warehouse') THEN json_type(attributes, '$.storage_profile') END,
            CASE WHEN kind IN ('database') THEN json_type(attributes, '$.warehouse_id') END,
            CASE WHEN kind IN ('database') THEN json_type(attributes, '$.location') END,
            CASE WHEN kind IN ('role_relationship') THEN json_type(attributes, '$.parent_role_name') END,
            CASE WHEN kind IN ('role_relationship') THEN json_type(attributes, '$.child_role_name') END,
            CASE WHEN kind IN ('service_account', 'role_mapping') THEN json_type(attributes, '$.role_id') END,
            CASE WHEN kind IN ('service_account') THEN json_type(attributes, '$.credential_key') END,
            CASE WHEN kind IN ('role_mapping') THEN json_type(attributes, '$.aws_role_arn') END
        ], lambda x: x IS NOT NULL AND x NOT IN ('VARCHAR', 'NULL')) ELSE [] END AS bad_strings,
        CASE WHEN kind = 'role' AND json_valid(attributes) AND json_type(attributes) = 'OBJECT' THEN json_type(attributes, '$.force_destroy') END AS flag_type
    FROM r
)
SELECT snapshot, kind, address, schema_version, attributes,
    CASE WHEN doc_type IS NULL THEN 'not_json'
         WHEN doc_type <> 'OBJECT' THEN 'not_object'
         WHEN len(bad_strings) > 0 OR coalesce(flag_type NOT IN ('BOOLEAN', 'NULL'), false) THEN 'bad_type'
         WHEN kind NOT IN ('storage_profile', 'warehouse', 'database', 'role', 'role_relationship', 'service_account', 'role_mapping') THEN 'unknown_kind'
    END AS reason
FROM t
WHERE doc_type IS NULL OR doc_type <> 'OBJECT' OR len(bad_strings) > 0 OR coalesce(flag_type NOT IN ('BOOLEAN', 'NULL'), false)
   OR kind NOT IN ('storage_profile', 'warehouse', 'database', 'role', 'role_relationship', 'service_account', 'role_mapping')
