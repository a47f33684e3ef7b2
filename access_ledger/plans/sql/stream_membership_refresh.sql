-- Final state of the streamed membership refresh: each role id's latest document as two email sets.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY role_id ORDER BY fetched_at DESC, pos DESC) AS rn FROM role_docs)
SELECT role_id, name AS role_name,
       list_sort(list_distinct([m.email FOR m IN members IF coalesce(m.withAdmin, false) AND m.email IS NOT NULL])) AS admin_members,
       list_sort(list_distinct([m.email FOR m IN members IF NOT coalesce(m.withAdmin, false) AND m.email IS NOT NULL])) AS members
FROM ranked WHERE rn = 1 AND role_id IS NOT NULL
