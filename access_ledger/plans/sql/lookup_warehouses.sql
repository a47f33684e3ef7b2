-- Warehouse lookups: by id when given, else the lowest-pos row with exactly that non-empty name.
WITH r AS (SELECT * FROM catalog_requests WHERE action = 'lookup' AND kind = 'warehouse'),
by_id AS (SELECT warehouse_id, arg_min(struct_pack(warehouse_id, name, region, storage_profile_id), pos) AS w FROM warehouse_listing GROUP BY warehouse_id),
by_name AS (SELECT name, arg_min(struct_pack(warehouse_id, name, region, storage_profile_id), pos) AS w FROM warehouse_listing WHERE name <> '' GROUP BY name),
m AS (
    SELECT r.request_id, CASE WHEN r.id IS NOT NULL THEN i.w ELSE n.w END AS w
    FROM r LEFT JOIN by_id i ON r.id = i.warehouse_id LEFT JOIN by_name n ON r.id IS NULL AND r.name = n.name
)
SELECT request_id, w.warehouse_id AS warehouse_id, w.name AS name, w.region AS region, w.storage_profile_id AS storage_profile_id,
       CASE WHEN w IS NULL THEN 'not_found' ELSE 'found' END AS status
FROM m
