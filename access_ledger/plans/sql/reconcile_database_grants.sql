-- Per address: the recorded key's current grants (version-0 records resolved by name) against
-- the declared sets; addresses whose declared sets hold a null or disallowed label give nothing.
WITH gs AS (SELECT DISTINCT * FROM grant_sets WHERE scope = 'database'),
g AS (
    SELECT warehouse_id, database_id, role.id AS role_id, privilege, withGrant AS with_grant, fetched_at,
           max(fetched_at) OVER (PARTITION BY warehouse_id, database_id, role.id) AS last_fetch
    FROM grant_listing WHERE scope = 'database'
),
cur AS (SELECT DISTINCT warehouse_id, database_id, role_id, privilege, with_grant FROM g WHERE fetched_at = last_fetch),
roles AS (SELECT name, CASE WHEN count(DISTINCT role_id) = 1 THEN min(role_id) END AS rid FROM role_docs WHERE role_id IS NOT NULL GROUP BY name),
dbs AS (
    SELECT warehouse_id, namespace[1] AS database_name, CASE WHEN count(DISTINCT database_id) = 1 THEN min(database_id) END AS dbid
    FROM namespace_listing WHERE len(namespace) = 1 AND database_id IS NOT NULL GROUP BY ALL
),
v0 AS (
    SELECT gs.address, gs.warehouse_id, dbs.dbid AS database_id, roles.rid AS role_id
    FROM gs LEFT JOIN roles ON gs.role_name = roles.name
    LEFT JOIN dbs ON gs.warehouse_id = dbs.warehouse_id AND gs.database_name = dbs.database_name
    WHERE gs.snapshot = 'state' AND gs.schema_version = 0
),
state_keys AS (
    SELECT DISTINCT * FROM (
        SELECT address, warehouse_id, database_id, role_id FROM gs WHERE snapshot = 'state' AND schema_version = 1
        UNION ALL SELECT address, warehouse_id, database_id, role_id FROM v0 WHERE database_id IS NOT NULL
    ) WHERE role_id IS NOT NULL
),
invalid AS (
    SELECT DISTINCT address FROM gs WHERE snapshot = 'desired' AND (
        list_bool_or([p IS NULL OR p NOT IN ('MODIFY_DATABASE', 'LIST_TABLES', 'CREATE_TABLE', 'FUTURE_SELECT', 'FUTURE_UPDATE', 'FUTURE_DROP_TABLE') FOR p IN coalesce(privileges, [])])
        OR list_bool_or([p IS NULL OR p NOT IN ('MODIFY_DATABASE', 'LIST_TABLES', 'CREATE_TABLE', 'FUTURE_SELECT', 'FUTURE_UPDATE', 'FUTURE_DROP_TABLE') FOR p IN coalesce(privileges_with_grant, [])])
    )
),
c AS (
    SELECT DISTINCT k.address, k.warehouse_id, k.database_id, k.role_id, x.privilege, x.with_grant
    FROM state_keys k JOIN cur x ON k.warehouse_id = x.warehouse_id AND k.database_id = x.database_id AND k.role_id = x.role_id
    WHERE k.address NOT IN (SELECT address FROM invalid)
),
declared AS (
    SELECT address, warehouse_id, database_id, role_id, unnest(privileges) AS privilege, false AS with_grant FROM gs WHERE snapshot = 'desired'
    UNION ALL
    SELECT address, warehouse_id, database_id, role_id, unnest(privileges_with_grant), true FROM gs WHERE snapshot = 'desired'
),
d AS (SELECT DISTINCT * FROM declared WHERE privilege IS NOT NULL AND address NOT IN (SELECT address FROM invalid))
SELECT DISTINCT warehouse_id, database_id, role_id, privilege, with_grant, 'revoke' AS action, 1 AS phase FROM (SELECT * FROM c EXCEPT SELECT * FROM d)
UNION ALL
SELECT DISTINCT warehouse_id, database_id, role_id, privilege, with_grant, 'grant', 2 FROM (SELECT * FROM d EXCEPT SELECT * FROM c)
