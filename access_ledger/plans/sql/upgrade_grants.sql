-- Version-0 recorded grants with role and database names resolved to unique ids.
WITH v0 AS (SELECT DISTINCT * FROM grant_sets WHERE snapshot = 'state' AND schema_version = 0),
roles AS (SELECT name, CASE WHEN count(DISTINCT role_id) = 1 THEN min(role_id) END AS rid FROM role_docs GROUP BY name),
dbs AS (
    SELECT warehouse_id, namespace[1] AS database_name,
           CASE WHEN count(DISTINCT database_id) = 1 THEN min(database_id) END AS dbid
    FROM namespace_listing WHERE len(namespace) = 1 GROUP BY ALL
),
j AS (
    SELECT v0.address, v0.warehouse_id, roles.rid, dbs.dbid, v0.privileges, v0.privileges_with_grant
    FROM v0 LEFT JOIN roles ON v0.role_name = roles.name
    LEFT JOIN dbs ON v0.warehouse_id = dbs.warehouse_id AND v0.database_name = dbs.database_name
)
SELECT address, warehouse_id, rid AS role_id, dbid AS database_id,
       CASE WHEN rid IS NOT NULL AND dbid IS NOT NULL THEN warehouse_id || '/' || dbid || '/' || rid END AS grant_id,
       privileges, privileges_with_grant,
       CASE WHEN rid IS NULL THEN 'role_missing' WHEN dbid IS NULL THEN 'database_missing' ELSE 'upgraded' END AS status
FROM j
