-- Recorded databases refreshed from the namespace listing: dropped when unlisted, error without a location.
WITH r AS (
    SELECT DISTINCT address, schema_version, attributes FROM resource_snapshots
    WHERE snapshot = 'state' AND kind = 'database' AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
),
rec AS (
    SELECT address, count(*) OVER (PARTITION BY address) AS n,
           row_number() OVER (PARTITION BY address ORDER BY schema_version DESC, attributes DESC) AS rn,
           json_extract_string(attributes, '$.id') AS id, json_extract_string(attributes, '$.warehouse_id') AS warehouse_id,
           json_extract_string(attributes, '$.name') AS name, json_extract_string(attributes, '$.location') AS location
    FROM r
),
listed AS (SELECT DISTINCT warehouse_id, database_id, array_to_string(namespace, '.') AS name, properties['location'] AS location FROM namespace_listing),
obs AS (SELECT warehouse_id, database_id, count(*) AS m, max(name) AS name, max(location) AS location FROM listed GROUP BY ALL),
j AS (
    SELECT rec.*, coalesce(obs.m, 0) AS m, obs.name AS o_name, obs.location AS o_location
    FROM rec LEFT JOIN obs ON rec.warehouse_id = obs.warehouse_id AND rec.id = obs.database_id WHERE rec.rn = 1
),
s AS (
    SELECT *, n > 1 OR id IS NULL OR m > 1 OR (m = 1 AND o_location IS NULL) AS err FROM j
)
SELECT address, warehouse_id, id,
       CASE WHEN err THEN name WHEN m = 0 THEN NULL ELSE o_name END AS name,
       CASE WHEN err THEN location WHEN m = 0 THEN NULL ELSE o_location END AS location,
       CASE WHEN err THEN 'error' WHEN m = 0 THEN 'dropped'
            WHEN o_name IS DISTINCT FROM name OR o_location IS DISTINCT FROM location THEN 'drifted' ELSE 'unchanged' END AS status
FROM s
