-- One outcome per page: the latest fetch (then the larger body) classified by status, body and JSON shape.
WITH p AS (
    SELECT page_id, arg_max(struct_pack(endpoint, status, body), struct_pack(f := fetched_at, n := len(body), b := body)) AS x
    FROM listing_pages GROUP BY page_id
),
c AS (
    SELECT page_id, x.endpoint AS endpoint, x.status AS status, x.body AS body,
           CASE WHEN x.body IS NOT NULL AND json_valid(x.body) THEN json_type(x.body) END AS shape,
           CASE x.endpoint WHEN 'members' THEN 'ARRAY' WHEN 'grants' THEN 'ARRAY' WHEN 'warehouses' THEN 'ARRAY'
                           WHEN 'roles' THEN 'OBJECT' WHEN 'databases' THEN 'OBJECT' END AS expected
    FROM p
),
o AS (
    SELECT *, CASE WHEN status <> 200 THEN 'http_error' WHEN body IS NULL THEN 'empty'
                   WHEN shape IS NULL OR expected IS NULL OR shape <> expected THEN 'malformed' ELSE 'parsed' END AS outcome
    FROM c
)
SELECT page_id, endpoint, outcome,
       CASE WHEN outcome <> 'parsed' THEN 0 WHEN shape = 'OBJECT' THEN 1 ELSE json_array_length(body) END AS items
FROM o
