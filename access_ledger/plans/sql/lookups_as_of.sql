-- The latest matching row that is not later than each role or database lookup.
WITH m AS (
    SELECT request_id, r.kind, requested_at, role_id AS id, fetched_at AS seen, d.pos
    FROM catalog_requests r LEFT JOIN role_docs d ON r.name = d.name WHERE action = 'lookup' AND r.kind = 'role'
    UNION ALL
    SELECT request_id, r.kind, requested_at, database_id, listed_at, n.pos
    FROM catalog_requests r LEFT JOIN namespace_listing n ON r.warehouse_id = n.warehouse_id
        AND (r.id = n.database_id OR r.id IS NULL AND n.namespace = [r.name]) WHERE action = 'lookup' AND r.kind = 'database'
)
SELECT request_id, kind, arg_max(id, struct_pack(seen, pos)) FILTER (seen <= requested_at) AS found_id, max(seen) FILTER (seen <= requested_at) AS as_of,
       CASE WHEN bool_or(seen <= requested_at) THEN 'found' WHEN count(seen) > 0 THEN 'not_yet' ELSE 'not_found' END AS status
FROM m GROUP BY request_id, kind
