-- Next recorded database grants: a valid declared address holds its declared expansion; an invalid
-- declared address that is also recorded keeps its key's current grants; recorded-only addresses vanish.
WITH gs AS (SELECT DISTINCT * FROM grant_sets WHERE scope = 'database' AND schema_version = 1),
g AS (
    SELECT warehouse_id, database_id, role.id AS role_id, privilege, withGrant AS with_grant, fetched_at,
           max(fetched_at) OVER (PARTITION BY warehouse_id, database_id, role.id) AS last_fetch
    FROM grant_listing WHERE scope = 'database'
),
cur AS (SELECT DISTINCT warehouse_id, database_id, role_id, privilege, with_grant FROM g WHERE fetched_at = last_fetch),
invalid AS (
    SELECT DISTINCT address FROM gs WHERE snapshot = 'desired' AND (
        list_bool_or([p IS NULL OR p NOT IN ('MODIFY_DATABASE', 'LIST_TABLES', 'CREATE_TABLE', 'FUTURE_SELECT', 'FUTURE_UPDATE', 'FUTURE_DROP_TABLE') FOR p IN coalesce(privileges, [])])
        OR list_bool_or([p IS NULL OR p NOT IN ('MODIFY_DATABASE', 'LIST_TABLES', 'CREATE_TABLE', 'FUTURE_SELECT', 'FUTURE_UPDATE', 'FUTURE_DROP_TABLE') FOR p IN coalesce(privileges_with_grant, [])])
    )
),
desired_keys AS (
    SELECT address, arg_max(struct_pack(warehouse_id, database_id, role_id), struct_pack(warehouse_id, database_id, role_id)) AS k
    FROM gs WHERE snapshot = 'desired' GROUP BY address
),
declared AS (
    SELECT address, warehouse_id, database_id, role_id, unnest(privileges) AS privilege, false AS with_grant FROM gs WHERE snapshot = 'desired'
    UNION ALL
    SELECT address, warehouse_id, database_id, role_id, unnest(privileges_with_grant), true FROM gs WHERE snapshot = 'desired'
),
valid AS (SELECT * FROM declared WHERE privilege IS NOT NULL AND address NOT IN (SELECT address FROM invalid)),
kept AS (
    SELECT s.address, dk.k.warehouse_id AS warehouse_id, dk.k.database_id AS database_id, dk.k.role_id AS role_id, c.privilege, c.with_grant
    FROM (SELECT DISTINCT address, warehouse_id, database_id, role_id FROM gs WHERE snapshot = 'state' AND role_id IS NOT NULL) s
    JOIN cur c ON s.warehouse_id = c.warehouse_id AND s.database_id = c.database_id AND s.role_id = c.role_id
    JOIN desired_keys dk ON dk.address = s.address
    WHERE s.address IN (SELECT address FROM invalid)
)
SELECT DISTINCT * FROM (SELECT * FROM valid UNION ALL SELECT * FROM kept)
