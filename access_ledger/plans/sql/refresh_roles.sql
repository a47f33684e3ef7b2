-- Recorded roles checked by exact name against the role documents; nothing is overwritten.
WITH r AS (
    SELECT DISTINCT address, schema_version, attributes FROM resource_snapshots
    WHERE snapshot = 'state' AND kind = 'role' AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
),
rec AS (
    SELECT address, count(*) OVER (PARTITION BY address) AS n,
           row_number() OVER (PARTITION BY address ORDER BY schema_version DESC, attributes DESC) AS rn,
           json_extract_string(attributes, '$.id') AS id, json_extract_string(attributes, '$.name') AS name,
           CASE WHEN json_type(attributes, '$.force_destroy') = 'BOOLEAN' THEN json_extract_string(attributes, '$.force_destroy') = 'true' END AS force_destroy
    FROM r
),
docs AS (SELECT name, arg_max(role_id, (fetched_at, pos)) AS role_id FROM role_docs GROUP BY name)
SELECT rec.address, rec.id, rec.name, rec.force_destroy, docs.role_id AS observed_id,
       CASE WHEN rec.n = 1 AND docs.role_id IS NOT NULL THEN 'unchanged' ELSE 'error' END AS status
FROM rec LEFT JOIN docs ON rec.name = docs.name WHERE rec.rn = 1
