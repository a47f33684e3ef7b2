-- Memberships of ids that the directory doesn't list, and the listed admins of their role.
WITH fetches AS (SELECT role_id, max((fetched_at, pos)) AS newest FROM role_docs GROUP BY role_id),
members AS (
    SELECT DISTINCT d.role_id, d.name AS role_name, m.id AS member_id, m.email, coalesce(m.withAdmin, false) AS with_admin
    FROM role_docs d JOIN fetches f ON d.role_id = f.role_id AND (d.fetched_at, d.pos) = f.newest, unnest(d.members) AS t(m)
)
SELECT role_id, role_name, member_id, max(email) AS email, with_admin,
    (SELECT count(DISTINCT a.member_id) FROM members a
     WHERE a.role_id = g.role_id AND a.with_admin AND EXISTS (FROM org_members o WHERE o.member_id = a.member_id)) AS admins_left
FROM members g
WHERE member_id IS NOT NULL AND NOT EXISTS (FROM org_members o WHERE o.member_id = g.member_id)
GROUP BY role_id, role_name, member_id, with_admin
