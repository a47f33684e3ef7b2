-- Version-0 recorded databases with the id of the one listed database of that name in that warehouse.
WITH r AS (
    SELECT DISTINCT address, schema_version, attributes FROM resource_snapshots
    WHERE snapshot = 'state' AND kind = 'database' AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
),
rec AS (
    SELECT address, schema_version, row_number() OVER (PARTITION BY address ORDER BY schema_version DESC, attributes DESC) AS rn,
           json_extract_string(attributes, '$.warehouse_id') AS warehouse_id, json_extract_string(attributes, '$.name') AS name,
           json_extract_string(attributes, '$.location') AS location
    FROM r
),
ids AS (
    SELECT warehouse_id, namespace[1] AS name, count(DISTINCT database_id) AS n, min(database_id) AS id
    FROM namespace_listing WHERE len(namespace) = 1 AND database_id IS NOT NULL GROUP BY ALL
)
SELECT rec.address, rec.warehouse_id, rec.name, CASE WHEN ids.n = 1 THEN ids.id END AS id, rec.location,
       CASE WHEN ids.n IS NULL THEN 'not_found' WHEN ids.n > 1 THEN 'ambiguous' ELSE 'upgraded' END AS status
FROM rec LEFT JOIN ids ON rec.warehouse_id = ids.warehouse_id AND rec.name = ids.name
WHERE rec.rn = 1 AND rec.schema_version = 0
