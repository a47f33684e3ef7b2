-- One JSON payload per grant key and phase of the database grant diff, ordered by privilege then flag.
WITH expanded AS (
    SELECT snapshot, warehouse_id, database_id, role_id, unnest(privileges) AS privilege, false AS with_grant
    FROM grant_sets WHERE scope = 'database' AND schema_version = 1
    UNION ALL
    SELECT snapshot, warehouse_id, database_id, role_id, unnest(privileges_with_grant), true
    FROM grant_sets WHERE scope = 'database' AND schema_version = 1
),
s AS (SELECT warehouse_id, database_id, role_id, privilege, with_grant FROM expanded WHERE snapshot = 'state' AND privilege IS NOT NULL),
d AS (SELECT warehouse_id, database_id, role_id, privilege, with_grant FROM expanded WHERE snapshot = 'desired' AND privilege IS NOT NULL),
changes AS (
    SELECT *, 1 AS phase FROM (SELECT * FROM s EXCEPT SELECT * FROM d)
    UNION ALL
    SELECT *, 2 AS phase FROM (SELECT * FROM d EXCEPT SELECT * FROM s)
)
SELECT warehouse_id, database_id, role_id, phase, count(*) AS count,
       to_json(list(struct_pack(roleId := role_id, privilege := privilege, withGrant := with_grant) ORDER BY privilege, with_grant))::VARCHAR AS payload
FROM changes GROUP BY warehouse_id, database_id, role_id, phase
