-- Recorded version-1 grant resources with both sets refreshed from their key's latest fetch.
WITH g AS (
    SELECT scope, warehouse_id, database_id, role.id AS role_id, privilege, withGrant, fetched_at,
           max(fetched_at) OVER (PARTITION BY scope, warehouse_id, database_id, role.id) AS last_fetch
    FROM grant_listing
),
sets AS (
    SELECT scope, warehouse_id, database_id, role_id,
           list_sort(list(DISTINCT privilege) FILTER (WHERE NOT withGrant)) AS p,
           list_sort(list(DISTINCT privilege) FILTER (WHERE withGrant)) AS pw
    FROM g WHERE fetched_at = last_fetch GROUP BY ALL
),
rec AS (SELECT DISTINCT * FROM grant_sets WHERE snapshot = 'state' AND schema_version = 1),
j AS (
    SELECT rec.address, rec.scope, rec.warehouse_id, rec.database_id, rec.role_id,
           CASE WHEN len(sets.p) > 0 THEN sets.p END AS np, CASE WHEN len(sets.pw) > 0 THEN sets.pw END AS npw,
           rec.privileges AS op, rec.privileges_with_grant AS opw
    FROM rec LEFT JOIN sets
      ON rec.scope IS NOT DISTINCT FROM sets.scope AND rec.warehouse_id IS NOT DISTINCT FROM sets.warehouse_id
     AND rec.database_id IS NOT DISTINCT FROM sets.database_id AND rec.role_id IS NOT DISTINCT FROM sets.role_id
)
SELECT address, scope,
       CASE WHEN scope = 'warehouse' THEN warehouse_id || '/' || role_id ELSE warehouse_id || '/' || database_id || '/' || role_id END AS grant_id,
       np AS privileges, npw AS privileges_with_grant,
       CASE WHEN list_sort(list_distinct(coalesce(np, []))) = list_sort(list_distinct(coalesce(op, [])))
             AND list_sort(list_distinct(coalesce(npw, []))) = list_sort(list_distinct(coalesce(opw, [])))
            THEN 'unchanged' ELSE 'drifted' END AS status
FROM j
