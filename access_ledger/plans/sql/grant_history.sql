-- Periods in which successive fetches of a grant key list a privilege, up to the first fetch that does not.
WITH r AS (
    SELECT DISTINCT scope, warehouse_id, database_id, role.id AS role_id, privilege, withGrant AS with_grant, fetched_at FROM grant_listing
),
f AS (
    SELECT *, row_number() OVER (PARTITION BY scope, warehouse_id, database_id, role_id ORDER BY fetched_at) AS n
    FROM (SELECT DISTINCT scope, warehouse_id, database_id, role_id, fetched_at FROM r)
),
runs AS (
    SELECT r.*, f.n, f.n - row_number() OVER (
        PARTITION BY r.scope, r.warehouse_id, r.database_id, r.role_id, privilege, with_grant ORDER BY r.fetched_at) AS run
    FROM r JOIN f ON (r.scope, r.warehouse_id, r.role_id, r.fetched_at) = (f.scope, f.warehouse_id, f.role_id, f.fetched_at)
        AND r.database_id IS NOT DISTINCT FROM f.database_id
),
p AS (
    SELECT scope, warehouse_id, database_id, role_id, privilege, with_grant, min(fetched_at) AS valid_from, max(n) + 1 AS following
    FROM runs GROUP BY scope, warehouse_id, database_id, role_id, privilege, with_grant, run
)
SELECT p.scope, p.warehouse_id, p.database_id, p.role_id, privilege, with_grant, valid_from, f.fetched_at AS valid_to
FROM p LEFT JOIN f ON (p.scope, p.warehouse_id, p.role_id, p.following) = (f.scope, f.warehouse_id, f.role_id, f.n)
    AND p.database_id IS NOT DISTINCT FROM f.database_id
