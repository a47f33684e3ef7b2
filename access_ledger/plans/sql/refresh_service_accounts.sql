-- Recorded service accounts: credential key overwritten from the observed record, name and role kept when absent.
WITH parsed AS (
    SELECT DISTINCT snapshot, address, schema_version, attributes FROM resource_snapshots
    WHERE kind = 'service_account' AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
),
rec AS (
    SELECT address, count(*) OVER (PARTITION BY address) AS n,
           row_number() OVER (PARTITION BY address ORDER BY schema_version DESC, attributes DESC) AS rn,
           json_extract_string(attributes, '$.id') AS id, json_extract_string(attributes, '$.name') AS name,
           json_extract_string(attributes, '$.role_id') AS role_id, json_extract_string(attributes, '$.credential_key') AS ckey
    FROM parsed WHERE snapshot = 'state'
),
obs_rows AS (
    SELECT DISTINCT json_extract_string(attributes, '$.id') AS id, json_extract_string(attributes, '$.name') AS name,
           json_extract_string(attributes, '$.role_id') AS role_id, json_extract_string(attributes, '$.credential_key') AS ckey
    FROM parsed WHERE snapshot = 'observed' AND json_extract_string(attributes, '$.id') IS NOT NULL
),
obs AS (SELECT id, count(*) AS m, max(name) AS name, max(role_id) AS role_id, max(ckey) AS ckey FROM obs_rows GROUP BY id),
j AS (
    SELECT rec.*, rec.n = 1 AND coalesce(obs.m, 0) = 1 AS ok, obs.name AS o_name, obs.role_id AS o_role, obs.ckey AS o_key
    FROM rec LEFT JOIN obs ON rec.id = obs.id WHERE rec.rn = 1
),
v AS (
    SELECT *, CASE WHEN ok THEN coalesce(o_name, name) ELSE name END AS new_name,
           CASE WHEN ok THEN coalesce(o_role, role_id) ELSE role_id END AS new_role,
           CASE WHEN ok THEN o_key ELSE ckey END AS new_key
    FROM j
)
SELECT address, id, new_name AS name, new_role AS role_id, new_key AS credential_key,
       CASE WHEN NOT ok THEN 'error'
            WHEN new_name IS DISTINCT FROM name OR new_role IS DISTINCT FROM role_id OR new_key IS DISTINCT FROM ckey THEN 'drifted'
            ELSE 'unchanged' END AS status
FROM v
