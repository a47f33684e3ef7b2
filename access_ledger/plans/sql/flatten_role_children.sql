-- Direct children of each role id's latest document, one row per (role_id, child_id).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY role_id ORDER BY fetched_at DESC, pos DESC) AS rn FROM role_docs
),
kids AS (SELECT role_id, name, unnest(children) AS child FROM ranked WHERE rn = 1)
SELECT role_id, max(name) AS role_name, child.id AS child_id, max(child.name) AS child_name
FROM kids WHERE child.id IS NOT NULL GROUP BY role_id, child.id
