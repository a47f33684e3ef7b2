-- Recorded warehouses: storage profile overwritten from the listing, name kept when the listing has none.
WITH r AS (
    SELECT DISTINCT address, schema_version, attributes FROM resource_snapshots
    WHERE snapshot = 'state' AND kind = 'warehouse' AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
),
rec AS (
    SELECT address, count(*) OVER (PARTITION BY address) AS n,
           row_number() OVER (PARTITION BY address ORDER BY schema_version DESC, attributes DESC) AS rn,
           json_extract_string(attributes, '$.id') AS id, json_extract_string(attributes, '$.name') AS name,
           json_extract_string(attributes, '$.storage_profile') AS profile
    FROM r
),
obs AS (
    SELECT warehouse_id, count(*) AS m, max(name) AS name, max(storage_profile_id) AS profile
    FROM (SELECT DISTINCT warehouse_id, name, storage_profile_id FROM warehouse_listing) GROUP BY warehouse_id
),
j AS (SELECT rec.*, obs.name AS o_name, obs.profile AS o_profile, rec.n = 1 AND coalesce(obs.m, 0) = 1 AS ok
      FROM rec LEFT JOIN obs ON rec.id = obs.warehouse_id WHERE rec.rn = 1),
v AS (SELECT *, CASE WHEN ok THEN coalesce(o_name, name) ELSE name END AS new_name,
             CASE WHEN ok THEN o_profile ELSE profile END AS new_profile FROM j)
SELECT address, id, new_name AS name, new_profile AS storage_profile,
       CASE WHEN NOT ok THEN 'error'
            WHEN new_name IS DISTINCT FROM name OR new_profile IS DISTINCT FROM profile THEN 'drifted' ELSE 'unchanged' END AS status
FROM v
