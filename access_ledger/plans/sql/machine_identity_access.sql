-- Current grants of the roles that observed service accounts and role mappings have.
WITH m AS (
    SELECT DISTINCT kind, CASE WHEN kind = 'service_account' THEN attributes ->> '$.id' ELSE attributes ->> '$.aws_role_arn' END AS identity, attributes ->> '$.role_id' AS role_id
    FROM (SELECT * FROM resource_snapshots WHERE snapshot = 'observed' AND json_valid(attributes)) WHERE kind IN ('service_account', 'role_mapping')
),
g AS (
    SELECT DISTINCT role.id AS role_id, scope, warehouse_id, database_id, privilege, withGrant AS with_grant FROM grant_listing
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY scope, warehouse_id, database_id, role.id)
)
SELECT kind, identity, role_id, scope, warehouse_id, database_id, privilege, with_grant FROM m JOIN g USING (role_id) WHERE identity IS NOT NULL
