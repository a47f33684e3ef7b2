-- Version-0 recorded databases and database grants resolved to version-1 ids, with a status.
WITH dbr AS (
    SELECT DISTINCT address, schema_version, attributes FROM resource_snapshots
    WHERE snapshot = 'state' AND kind = 'database' AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
),
dbrec AS (
    SELECT address, schema_version, row_number() OVER (PARTITION BY address ORDER BY schema_version DESC, attributes DESC) AS rn,
           json_extract_string(attributes, '$.warehouse_id') AS warehouse_id, json_extract_string(attributes, '$.name') AS name
    FROM dbr
),
ids AS (
    SELECT warehouse_id, namespace[1] AS name, count(DISTINCT database_id) AS n, min(database_id) AS id
    FROM namespace_listing WHERE len(namespace) = 1 AND database_id IS NOT NULL GROUP BY ALL
),
databases AS (
    SELECT 'database' AS kind, d.address,
           CASE WHEN ids.n IS NULL THEN 'database_missing' WHEN ids.n > 1 THEN 'ambiguous' ELSE 'upgraded' END AS status,
           NULL::VARCHAR AS role_id, CASE WHEN ids.n = 1 THEN ids.id END AS database_id, CASE WHEN ids.n = 1 THEN ids.id END AS new_id
    FROM dbrec d LEFT JOIN ids ON d.warehouse_id = ids.warehouse_id AND d.name = ids.name
    WHERE d.rn = 1 AND d.schema_version = 0
),
v0 AS (
    SELECT address, max(struct_pack(warehouse_id, role_name, database_name)) AS g
    FROM (SELECT DISTINCT * FROM grant_sets WHERE snapshot = 'state' AND schema_version = 0) GROUP BY address
),
roles AS (SELECT name, count(DISTINCT role_id) AS n, min(role_id) AS id FROM role_docs WHERE role_id IS NOT NULL GROUP BY name),
grants AS (
    SELECT 'database_grants' AS kind, v0.address,
           CASE WHEN roles.n IS NULL THEN 'role_missing' WHEN roles.n > 1 THEN 'ambiguous'
                WHEN ids.n IS NULL THEN 'database_missing' WHEN ids.n > 1 THEN 'ambiguous' ELSE 'upgraded' END AS status,
           CASE WHEN roles.n = 1 THEN roles.id END AS role_id, CASE WHEN ids.n = 1 THEN ids.id END AS database_id,
           CASE WHEN roles.n = 1 AND ids.n = 1 THEN v0.g.warehouse_id || '/' || ids.id || '/' || roles.id END AS new_id
    FROM v0 LEFT JOIN roles ON v0.g.role_name = roles.name
    LEFT JOIN ids ON v0.g.warehouse_id = ids.warehouse_id AND v0.g.database_name = ids.name
)
SELECT * FROM databases UNION ALL SELECT * FROM grants
