-- Role lookups to the role id of the name's latest document (latest fetch, then highest pos).
WITH r AS (SELECT * FROM catalog_requests WHERE action = 'lookup' AND kind = 'role'),
latest AS (SELECT name, arg_max(role_id, (fetched_at, pos)) AS role_id FROM role_docs GROUP BY name)
SELECT r.request_id, r.name, l.role_id, CASE WHEN l.role_id IS NULL THEN 'not_found' ELSE 'found' END AS status
FROM r LEFT JOIN latest l ON r.name = l.name
