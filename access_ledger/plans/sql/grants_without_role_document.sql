-- Export rows whose role id has no document, duplicates kept.
SELECT warehouse_id, database_id, scope, g.role.id AS role_id, g.role.name AS role_name, privilege, withGrant AS with_grant, fetched_at
FROM grant_listing g
WHERE NOT EXISTS (SELECT 1 FROM role_docs r WHERE r.role_id = g.role.id)
