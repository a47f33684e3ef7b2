-- Every matching exported label per (warehouse, database name, role name) of version-0 records.
WITH req AS (SELECT DISTINCT warehouse_id, database_name, role_name FROM grant_sets WHERE schema_version = 0),
dbs AS (SELECT DISTINCT warehouse_id, namespace[1] AS database_name, database_id FROM namespace_listing WHERE len(namespace) = 1),
hits AS (
    SELECT req.warehouse_id, req.database_name, req.role_name, g.privilege, g.withGrant
    FROM req JOIN dbs ON req.warehouse_id = dbs.warehouse_id AND req.database_name = dbs.database_name
    JOIN grant_listing g ON g.scope = 'database' AND g.warehouse_id = req.warehouse_id AND g.database_id = dbs.database_id AND g.role.name = req.role_name
)
SELECT req.warehouse_id, req.database_name, req.role_name,
       coalesce((SELECT list_sort(list(privilege)) FROM hits h WHERE h.warehouse_id IS NOT DISTINCT FROM req.warehouse_id AND h.database_name IS NOT DISTINCT FROM req.database_name AND h.role_name IS NOT DISTINCT FROM req.role_name AND NOT h.withGrant), []) AS privileges,
       coalesce((SELECT list_sort(list(privilege)) FROM hits h WHERE h.warehouse_id IS NOT DISTINCT FROM req.warehouse_id AND h.database_name IS NOT DISTINCT FROM req.database_name AND h.role_name IS NOT DISTINCT FROM req.role_name AND h.withGrant), []) AS privileges_with_grant
FROM req
