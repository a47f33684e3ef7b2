-- Database lookups inside a warehouse by id, or else by one-level name, with the location.
WITH r AS (SELECT * FROM catalog_requests WHERE action = 'lookup' AND kind = 'database'),
dbs AS (
    SELECT DISTINCT warehouse_id, database_id, array_to_string(namespace, '.') AS dbname,
           CASE WHEN len(namespace) = 1 THEN namespace[1] END AS single_name, properties['location'] AS location
    FROM namespace_listing
),
m AS (
    SELECT r.request_id, r.warehouse_id, r.name, count(DISTINCT dbs.database_id) AS n,
           max(struct_pack(db := dbs.database_id, nm := dbs.dbname, loc := dbs.location)) AS hit
    FROM r LEFT JOIN dbs ON r.warehouse_id = dbs.warehouse_id
        AND ((r.id IS NOT NULL AND r.id = dbs.database_id) OR (r.id IS NULL AND r.name = dbs.single_name))
    GROUP BY r.request_id, r.warehouse_id, r.id, r.name
)
SELECT request_id, warehouse_id,
       CASE WHEN n = 1 THEN hit.db END AS database_id,
       CASE WHEN n = 1 THEN hit.nm ELSE name END AS name,
       CASE WHEN n = 1 THEN hit.loc END AS location,
       CASE WHEN n = 0 THEN 'not_found' WHEN n > 1 THEN 'ambiguous' WHEN hit.loc IS NULL THEN 'no_location' ELSE 'found' END AS status
FROM m
