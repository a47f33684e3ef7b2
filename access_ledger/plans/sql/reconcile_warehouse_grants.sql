-- Per address: the recorded key's current grants against the declared sets, on the warehouse key.
WITH gs AS (SELECT DISTINCT * FROM grant_sets WHERE scope = 'warehouse'),
g AS (
    SELECT warehouse_id, database_id, role.id AS role_id, privilege, withGrant AS with_grant, fetched_at,
           max(fetched_at) OVER (PARTITION BY warehouse_id, database_id, role.id) AS last_fetch
    FROM grant_listing WHERE scope = 'warehouse'
),
cur AS (SELECT DISTINCT warehouse_id, role_id, privilege, with_grant FROM g WHERE fetched_at = last_fetch),
state_keys AS (SELECT DISTINCT address, warehouse_id, role_id FROM gs WHERE snapshot = 'state' AND schema_version = 1 AND role_id IS NOT NULL),
current_side AS (
    SELECT k.address, k.warehouse_id, k.role_id, c.privilege, c.with_grant
    FROM state_keys k JOIN cur c ON k.warehouse_id = c.warehouse_id AND k.role_id = c.role_id
),
declared_side AS (
    SELECT address, warehouse_id, role_id, unnest(privileges) AS privilege, false AS with_grant FROM gs WHERE snapshot = 'desired'
    UNION ALL
    SELECT address, warehouse_id, role_id, unnest(privileges_with_grant), true FROM gs WHERE snapshot = 'desired'
),
d AS (SELECT DISTINCT * FROM declared_side WHERE privilege IS NOT NULL),
c AS (SELECT DISTINCT * FROM current_side)
SELECT DISTINCT warehouse_id, role_id, privilege, with_grant, 'revoke' AS action, 1 AS phase FROM (SELECT * FROM c EXCEPT SELECT * FROM d)
UNION ALL
SELECT DISTINCT warehouse_id, role_id, privilege, with_grant, 'grant', 2 FROM (SELECT * FROM d EXCEPT SELECT * FROM c)
