-- Grant import requests: parsed id, role resolved by exact name, the key's latest-fetch sets.
WITH r AS (SELECT request_id, string_split(import_id, '/') AS s FROM catalog_requests WHERE action = 'import' AND kind = 'database_grants'),
p AS (
    SELECT request_id, CASE WHEN len(s) <= 3 THEN s ELSE list_append(s[1:2], array_to_string(s[3:], '/')) END AS parts FROM r
),
q AS (SELECT request_id, parts, coalesce(len(parts) = 3 AND NOT list_bool_or([x = '' FOR x IN parts]), false) AS ok FROM p),
roles AS (SELECT name, CASE WHEN count(DISTINCT role_id) = 1 THEN min(role_id) END AS id FROM role_docs WHERE role_id IS NOT NULL GROUP BY name),
g AS (
    SELECT warehouse_id, database_id, role.id AS role_id, privilege, withGrant, fetched_at,
           max(fetched_at) OVER (PARTITION BY warehouse_id, database_id, role.id) AS last_fetch
    FROM grant_listing WHERE scope = 'database'
),
sets AS (
    SELECT warehouse_id, database_id, role_id,
           list_sort(list(DISTINCT privilege) FILTER (WHERE NOT withGrant)) AS p,
           list_sort(list(DISTINCT privilege) FILTER (WHERE withGrant)) AS pw
    FROM g WHERE fetched_at = last_fetch GROUP BY ALL
),
j AS (
    SELECT q.request_id, q.ok, q.parts[1] AS wh, q.parts[2] AS db, roles.id AS rid, sets.p, sets.pw
    FROM q LEFT JOIN roles ON q.ok AND roles.name = q.parts[3]
    LEFT JOIN sets ON sets.warehouse_id = q.parts[1] AND sets.database_id = q.parts[2] AND sets.role_id = roles.id
),
s AS (SELECT *, CASE WHEN NOT ok THEN 'malformed' WHEN rid IS NULL THEN 'not_found' ELSE 'ok' END AS status FROM j)
SELECT request_id,
       CASE WHEN status = 'ok' THEN wh END AS warehouse_id, CASE WHEN status = 'ok' THEN db END AS database_id,
       CASE WHEN status = 'ok' THEN rid END AS role_id, CASE WHEN status = 'ok' THEN wh || '/' || db || '/' || rid END AS grant_id,
       CASE WHEN status = 'ok' AND len(p) > 0 THEN p END AS privileges,
       CASE WHEN status = 'ok' AND len(pw) > 0 THEN pw END AS privileges_with_grant,
       status
FROM s
