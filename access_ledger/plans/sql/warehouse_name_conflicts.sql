-- Names listed under two or more warehouse ids, and the id of the lowest-pos listing.
SELECT name, list_sort(list(DISTINCT warehouse_id)) AS warehouse_ids, arg_min(warehouse_id, pos) AS winner
FROM warehouse_listing WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT warehouse_id) >= 2
