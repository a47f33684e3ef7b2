-- Elements of grant pages that are JSON arrays (status 200), with the warehouse and database from the path.
WITH p AS (
    SELECT page_id, arg_max(struct_pack(endpoint, status, request_path, body), struct_pack(f := fetched_at, n := len(body), b := body)) AS x
    FROM listing_pages GROUP BY page_id
),
g AS (
    SELECT page_id, x.request_path AS request_path, x.body AS body FROM p
    WHERE x.endpoint = 'grants' AND x.status = 200 AND x.body IS NOT NULL AND json_valid(x.body) AND json_type(x.body) = 'ARRAY'
),
e AS (SELECT page_id, request_path, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS position, body FROM g)
SELECT page_id, CAST(position AS INTEGER) AS position,
       nullif(regexp_extract(request_path, '^/v1/warehouses/([^/]+)/namespaces/(.+)/grants$', 1), '') AS warehouse_id,
       nullif(regexp_extract(request_path, '^/v1/warehouses/([^/]+)/namespaces/(.+)/grants$', 2), '') AS database_name,
       json_extract_string(body, '$[' || position || '].role.id') AS role_id,
       json_extract_string(body, '$[' || position || '].role.name') AS role_name,
       json_extract_string(body, '$[' || position || '].privilege') AS privilege,
       CASE json_type(body, '$[' || position || '].withGrant') WHEN 'BOOLEAN' THEN json_extract_string(body, '$[' || position || '].withGrant') = 'true' END AS with_grant
FROM e
