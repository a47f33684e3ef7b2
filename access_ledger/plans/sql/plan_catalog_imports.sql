-- Objects of the service that no recorded row manages, by kind and import id.
WITH docs AS (
    SELECT name, arg_max(struct_pack(children, members), struct_pack(fetched_at, pos)) AS d FROM role_docs GROUP BY name
),
g AS (
    SELECT DISTINCT warehouse_id, database_id, role.id AS role_id, role.name AS name FROM grant_listing WHERE scope = 'database'
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY warehouse_id, database_id, role.id)
),
held(kind, import_id, a, b, c) AS (
    SELECT 'warehouse', warehouse_id, warehouse_id, '', '' FROM warehouse_listing
    UNION SELECT 'storage_profile', s3_bucket_name, profile_id, '', '' FROM storage_profiles
    UNION SELECT 'database', warehouse_id || '/' || database_id, warehouse_id, database_id, '' FROM namespace_listing
    UNION SELECT 'role', name, name, '', '' FROM docs
    UNION SELECT 'role_membership', name, name, '', '' FROM docs WHERE len(d.members) > 0
    UNION SELECT 'role_relationship', name || '/' || child.name, name, child.name, '' FROM (SELECT name, unnest(d.children) AS child FROM docs)
    UNION SELECT 'service_account', attributes ->> '$.id', attributes ->> '$.id', '', '' FROM resource_snapshots
        WHERE snapshot = 'observed' AND kind = 'service_account' AND json_valid(attributes)
    UNION SELECT 'database_grants', warehouse_id || '/' || database_id || '/' || name, warehouse_id, database_id, role_id FROM g
),
s AS (
    SELECT kind, address, schema_version, CASE WHEN json_valid(attributes) THEN attributes::JSON END AS j FROM resource_snapshots WHERE snapshot = 'state'
),
dbs AS (
    SELECT warehouse_id, namespace[1] AS name, min(database_id) AS id FROM namespace_listing WHERE len(namespace) = 1
    GROUP BY ALL HAVING count(DISTINCT database_id) = 1
),
roles AS (SELECT name, min(role_id) AS id FROM role_docs GROUP BY name HAVING count(DISTINCT role_id) = 1),
managed(kind, a, b, c) AS (
    SELECT kind, j ->> '$.id', '', '' FROM s WHERE kind IN ('warehouse', 'storage_profile', 'service_account')
    UNION SELECT kind, j ->> '$.name', '', '' FROM s WHERE kind = 'role'
    UNION SELECT kind, j ->> '$.parent_role_name', j ->> '$.child_role_name', '' FROM s WHERE kind = 'role_relationship'
    UNION SELECT kind, j ->> '$.warehouse_id', j ->> '$.id', '' FROM s WHERE kind = 'database' AND schema_version = 1
    UNION SELECT kind, dbs.warehouse_id, dbs.id, '' FROM s JOIN dbs ON j ->> '$.warehouse_id' = dbs.warehouse_id AND j ->> '$.name' = dbs.name
        WHERE kind = 'database' AND schema_version = 0
    UNION SELECT 'role_membership', role_name, '', '' FROM membership_sets WHERE snapshot = 'state'
    UNION SELECT 'database_grants', warehouse_id, database_id, role_id FROM grant_sets WHERE snapshot = 'state' AND scope = 'database' AND schema_version = 1
    UNION SELECT 'database_grants', r.warehouse_id, dbs.id, roles.id FROM grant_sets r JOIN roles ON r.role_name = roles.name
        JOIN dbs ON r.warehouse_id = dbs.warehouse_id AND r.database_name = dbs.name WHERE snapshot = 'state' AND schema_version = 0
)
SELECT DISTINCT kind, import_id FROM held ANTI JOIN managed USING (kind, a, b, c)
WHERE import_id IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
