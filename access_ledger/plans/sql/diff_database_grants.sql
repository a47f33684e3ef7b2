-- Database grant diff as two set differences over the expanded sides.
WITH expanded AS (
    SELECT snapshot, warehouse_id, database_id, role_id, unnest(privileges) AS privilege, false AS with_grant
    FROM grant_sets WHERE scope = 'database' AND schema_version = 1
    UNION ALL
    SELECT snapshot, warehouse_id, database_id, role_id, unnest(privileges_with_grant), true
    FROM grant_sets WHERE scope = 'database' AND schema_version = 1
),
s AS (SELECT warehouse_id, database_id, role_id, privilege, with_grant FROM expanded WHERE snapshot = 'state' AND privilege IS NOT NULL),
d AS (SELECT warehouse_id, database_id, role_id, privilege, with_grant FROM expanded WHERE snapshot = 'desired' AND privilege IS NOT NULL)
SELECT *, 'revoke' AS action, 1 AS phase FROM (SELECT * FROM s EXCEPT SELECT * FROM d)
UNION ALL
SELECT *, 'grant' AS action, 2 AS phase FROM (SELECT * FROM d EXCEPT SELECT * FROM s)
