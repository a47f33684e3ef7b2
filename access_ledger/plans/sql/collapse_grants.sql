-- Each grant key's latest fetch as two sorted distinct sets, an empty side null.
WITH g AS (
    SELECT scope, warehouse_id, database_id, role.id AS role_id, role.name AS role_name, privilege, withGrant, fetched_at,
           max(fetched_at) OVER (PARTITION BY scope, warehouse_id, database_id, role.id) AS last_fetch
    FROM grant_listing
),
cur AS (SELECT * FROM g WHERE fetched_at = last_fetch),
sets AS (
    SELECT scope, warehouse_id, database_id, role_id, max(role_name) AS role_name,
           list_sort(list(DISTINCT privilege) FILTER (WHERE NOT withGrant)) AS p,
           list_sort(list(DISTINCT privilege) FILTER (WHERE withGrant)) AS pw
    FROM cur GROUP BY scope, warehouse_id, database_id, role_id
)
SELECT scope, warehouse_id, database_id, role_id, role_name,
       CASE WHEN len(p) > 0 THEN p END AS privileges, CASE WHEN len(pw) > 0 THEN pw END AS privileges_with_grant
FROM sets
