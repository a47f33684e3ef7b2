-- One row per distinct (snapshot, address, privilege, with_grant) of every grant resource.
WITH rows AS (SELECT DISTINCT * FROM grant_sets),
flat AS (
    SELECT *, unnest(privileges) AS privilege, false AS with_grant FROM rows
    UNION ALL
    SELECT *, unnest(privileges_with_grant), true FROM rows
)
SELECT DISTINCT snapshot, address, scope, warehouse_id, database_id, role_id,
       CASE WHEN schema_version = 0 THEN role_name END AS role_name,
       CASE WHEN schema_version = 0 THEN database_name END AS database_name,
       privilege, with_grant
FROM flat WHERE privilege IS NOT NULL
