-- Members of each role id's latest document, one row per (role_id, member_id, with_admin).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY role_id ORDER BY fetched_at DESC, pos DESC) AS rn FROM role_docs
),
listed AS (SELECT role_id, name, unnest(members) AS member FROM ranked WHERE rn = 1)
SELECT role_id, max(name) AS role_name, member.id AS member_id, max(member.email) AS email, coalesce(member.withAdmin, false) AS with_admin
FROM listed WHERE member.id IS NOT NULL
GROUP BY role_id, member.id, coalesce(member.withAdmin, false)
