-- Declared resources with a required attribute absent or null, per kind.
WITH r AS (
    SELECT DISTINCT kind, address, attributes FROM resource_snapshots
    WHERE snapshot = 'desired' AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
),
need(kind, attribute) AS (VALUES
    ('storage_profile', 'region'), ('storage_profile', 's3_bucket_name'), ('storage_profile', 'role_arn'),
    ('warehouse', 'name'), ('warehouse', 'storage_profile'), ('database', 'warehouse_id'), ('database', 'name'),
    ('role', 'name'), ('role_relationship', 'parent_role_name'), ('role_relationship', 'child_role_name'),
    ('service_account', 'name'), ('service_account', 'role_id'), ('role_mapping', 'role_id'), ('role_mapping', 'aws_role_arn')
),
resources AS (
    SELECT r.kind, r.address, need.attribute FROM r JOIN need ON r.kind = need.kind
    WHERE coalesce(json_type(r.attributes, '$.' || need.attribute), 'NULL') = 'NULL'
),
m AS (SELECT DISTINCT address, role_name, admin_members, members FROM membership_sets WHERE snapshot = 'desired'),
memberships AS (
    SELECT 'membership' AS kind, address, 'role_name' AS attribute FROM m WHERE role_name IS NULL
    UNION ALL SELECT 'membership', address, 'admin_members' FROM m WHERE admin_members IS NULL
    UNION ALL SELECT 'membership', address, 'members' FROM m WHERE members IS NULL
),
g AS (SELECT DISTINCT address, scope, role_id, warehouse_id, database_id FROM grant_sets WHERE snapshot = 'desired'),
grants AS (
    SELECT scope || '_grants' AS kind, address, 'role_id' AS attribute FROM g WHERE role_id IS NULL AND scope IN ('database', 'warehouse')
    UNION ALL SELECT scope || '_grants', address, 'warehouse_id' FROM g WHERE warehouse_id IS NULL AND scope IN ('database', 'warehouse')
    UNION ALL SELECT 'database_grants', address, 'database_id' FROM g WHERE database_id IS NULL AND scope = 'database'
)
SELECT DISTINCT * FROM (SELECT * FROM resources UNION ALL SELECT * FROM memberships UNION ALL SELECT * FROM grants)
