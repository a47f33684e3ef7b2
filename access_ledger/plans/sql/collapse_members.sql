-- Each role name's latest document as sorted distinct admin and plain email sets.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, pos DESC) AS rn FROM role_docs
)
SELECT name AS role_name, role_id,
       list_sort(list_distinct([m.email FOR m IN members IF coalesce(m.withAdmin, false) AND m.email IS NOT NULL])) AS admin_members,
       list_sort(list_distinct([m.email FOR m IN members IF NOT coalesce(m.withAdmin, false) AND m.email IS NOT NULL])) AS members
FROM ranked WHERE rn = 1
