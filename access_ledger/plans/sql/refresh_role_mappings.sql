-- Recorded role mappings: missing name and role filled from the observed record; the ARN is never refreshed.
WITH parsed AS (
    SELECT DISTINCT snapshot, address, schema_version, attributes FROM resource_snapshots
    WHERE kind = 'role_mapping' AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
),
rec AS (
    SELECT address, count(*) OVER (PARTITION BY address) AS n,
           row_number() OVER (PARTITION BY address ORDER BY schema_version DESC, attributes DESC) AS rn,
           json_extract_string(attributes, '$.id') AS id, json_extract_string(attributes, '$.name') AS name,
           json_extract_string(attributes, '$.role_id') AS role_id, json_extract_string(attributes, '$.aws_role_arn') AS arn
    FROM parsed WHERE snapshot = 'state'
),
obs_rows AS (
    SELECT DISTINCT json_extract_string(attributes, '$.id') AS id, json_extract_string(attributes, '$.name') AS name,
           json_extract_string(attributes, '$.role_id') AS role_id, json_extract_string(attributes, '$.aws_role_arn') AS arn
    FROM parsed WHERE snapshot = 'observed' AND json_extract_string(attributes, '$.id') IS NOT NULL
),
obs AS (SELECT id, count(*) AS m, max(name) AS name, max(role_id) AS role_id, max(arn) AS arn FROM obs_rows GROUP BY id),
j AS (
    SELECT rec.*, rec.n = 1 AND coalesce(obs.m, 0) = 1 AS ok, obs.name AS o_name, obs.role_id AS o_role, obs.arn AS o_arn
    FROM rec LEFT JOIN obs ON rec.id = obs.id WHERE rec.rn = 1
)
SELECT address, id,
       CASE WHEN ok THEN coalesce(name, o_name) ELSE name END AS name,
       CASE WHEN ok THEN coalesce(role_id, o_role) ELSE role_id END AS role_id,
       arn AS aws_role_arn,
       CASE WHEN ok THEN o_arn IS DISTINCT FROM arn END AS arn_differs,
       CASE WHEN ok THEN 'unchanged' ELSE 'error' END AS status
FROM j
