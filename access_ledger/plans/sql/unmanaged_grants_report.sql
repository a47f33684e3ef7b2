-- Current exported grants whose key is not named by any version-1 grant resource.
WITH g AS (
    SELECT scope, warehouse_id, database_id, role.id AS role_id, role.name AS role_name, privilege, withGrant AS with_grant, fetched_at,
           max(fetched_at) OVER (PARTITION BY scope, warehouse_id, database_id, role.id) AS last_fetch
    FROM grant_listing
),
cur AS (
    SELECT scope, warehouse_id, database_id, role_id, max(role_name) AS role_name, privilege, with_grant
    FROM g WHERE fetched_at = last_fetch
    GROUP BY scope, warehouse_id, database_id, role_id, privilege, with_grant
)
SELECT * FROM cur c
WHERE NOT EXISTS (
    SELECT 1 FROM grant_sets m
    WHERE m.schema_version = 1 AND m.scope IS NOT DISTINCT FROM c.scope AND m.warehouse_id IS NOT DISTINCT FROM c.warehouse_id
      AND m.database_id IS NOT DISTINCT FROM c.database_id AND m.role_id IS NOT DISTINCT FROM c.role_id
)
