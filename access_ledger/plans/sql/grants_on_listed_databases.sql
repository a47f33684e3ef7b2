-- Database-scope export rows whose database is listed in the same warehouse, duplicates kept.
SELECT warehouse_id, database_id, scope, g.role.id AS role_id, g.role.name AS role_name, privilege, withGrant AS with_grant, fetched_at
FROM grant_listing g
WHERE scope = 'database'
  AND EXISTS (SELECT 1 FROM namespace_listing n WHERE n.warehouse_id = g.warehouse_id AND n.database_id = g.database_id)
