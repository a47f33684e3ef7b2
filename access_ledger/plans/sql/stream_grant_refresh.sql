-- Final state of the streamed grant refresh: distinct rows of each key's latest fetch.
WITH g AS (
    SELECT scope, warehouse_id, database_id, role.id AS role_id, role.name AS role_name, privilege, withGrant AS with_grant, fetched_at,
           max(fetched_at) OVER (PARTITION BY scope, warehouse_id, database_id, role.id) AS last_fetch
    FROM grant_listing
)
SELECT scope, warehouse_id, database_id, role_id, max(role_name) AS role_name, privilege, with_grant, max(fetched_at) AS fetched_at
FROM g WHERE fetched_at = last_fetch
GROUP BY scope, warehouse_id, database_id, role_id, privilege, with_grant
