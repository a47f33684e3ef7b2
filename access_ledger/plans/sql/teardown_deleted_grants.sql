-- Revokes of every recorded privilege of addresses recorded but not declared.
WITH gs AS (SELECT DISTINCT * FROM grant_sets),
deleted AS (SELECT address FROM gs WHERE snapshot = 'state' EXCEPT SELECT address FROM gs WHERE snapshot = 'desired'),
rec AS (SELECT * FROM gs WHERE snapshot = 'state' AND address IN (SELECT address FROM deleted)),
flat AS (
    SELECT *, unnest(privileges) AS privilege, false AS with_grant FROM rec
    UNION ALL
    SELECT *, unnest(privileges_with_grant), true FROM rec
)
SELECT DISTINCT address, scope, warehouse_id,
       CASE WHEN schema_version = 0 THEN NULL ELSE database_id END AS database_id,
       CASE WHEN schema_version = 0 THEN NULL ELSE role_id END AS role_id,
       CASE WHEN schema_version = 0 THEN role_name END AS role_name,
       CASE WHEN schema_version = 0 THEN database_name END AS database_name,
       privilege, with_grant, 'revoke' AS action
FROM flat WHERE privilege IS NOT NULL
