-- Composite grant ids, credential keys and mapping names; null when a part is null or the address conflicts.
WITH g AS (
    SELECT DISTINCT * FROM grant_sets WHERE schema_version = 1 AND scope IN ('database', 'warehouse')
),
grants AS (
    SELECT scope || '_grants' AS kind, snapshot, address,
           CASE WHEN scope = 'database' THEN warehouse_id || '/' || database_id || '/' || role_id ELSE warehouse_id || '/' || role_id END AS derived_id
    FROM g
),
r AS (
    SELECT DISTINCT snapshot, kind, address, schema_version, attributes FROM resource_snapshots
    WHERE kind IN ('service_account', 'role_mapping') AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
      AND coalesce(json_type(attributes, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(attributes, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(attributes, '$.role_id'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(attributes, '$.credential_key'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(attributes, '$.aws_role_arn'), 'NULL') IN ('VARCHAR', 'NULL')
),
resources AS (
    SELECT kind, snapshot, address,
           CASE WHEN kind = 'service_account' THEN json_extract_string(attributes, '$.id')
                ELSE json_extract_string(attributes, '$.role_id') || '-' || json_extract_string(attributes, '$.aws_role_arn') END AS derived_id
    FROM r
)
SELECT kind, snapshot, address, CASE WHEN count(*) = 1 THEN max(derived_id) END AS derived_id
FROM (SELECT * FROM grants UNION ALL SELECT * FROM resources) GROUP BY kind, snapshot, address
