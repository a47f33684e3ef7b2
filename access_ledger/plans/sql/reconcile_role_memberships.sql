-- Current membership (each role name's latest document) against declared sets, on resolved ids per tier.
WITH ms AS (SELECT DISTINCT * FROM membership_sets WHERE snapshot IN ('state', 'desired')),
dir AS (SELECT email, arg_max(member_id, pos) AS member_id FROM org_members GROUP BY email),
in_state AS (SELECT DISTINCT role_name FROM ms WHERE snapshot = 'state'),
in_desired AS (SELECT DISTINCT role_name FROM ms WHERE snapshot = 'desired'),
both_sides AS (SELECT role_name FROM in_state INTERSECT SELECT role_name FROM in_desired),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, pos DESC) AS rn FROM role_docs),
docs AS (SELECT name AS role_name, members FROM ranked WHERE rn = 1),
cur AS (
    SELECT role_name, m.email AS email, coalesce(m.withAdmin, false) AS with_admin
    FROM (SELECT d.role_name, unnest(d.members) AS m FROM docs d WHERE d.role_name IN (SELECT role_name FROM in_state))
),
decl AS (
    SELECT role_name, unnest(admin_members) AS email, true AS with_admin FROM ms WHERE snapshot = 'desired'
    UNION ALL
    SELECT role_name, unnest(members), false FROM ms WHERE snapshot = 'desired'
),
c AS (SELECT cur.*, dir.member_id FROM cur LEFT JOIN dir ON cur.email = dir.email WHERE cur.email IS NOT NULL),
d AS (SELECT decl.*, dir.member_id FROM decl LEFT JOIN dir ON decl.email = dir.email WHERE decl.email IS NOT NULL),
blocked AS (
    SELECT role_name FROM both_sides WHERE
        role_name IN (SELECT role_name FROM c WHERE member_id IS NULL)
        OR role_name IN (SELECT role_name FROM d WHERE member_id IS NULL)
        OR role_name IN (SELECT role_name FROM ms WHERE snapshot = 'desired' AND (admin_members IS NULL OR len(list_intersect(admin_members, members)) > 0))
        OR role_name NOT IN (SELECT role_name FROM docs)
),
cs AS (SELECT DISTINCT role_name, member_id, with_admin FROM c WHERE member_id IS NOT NULL AND role_name NOT IN (SELECT role_name FROM blocked)),
ds AS (SELECT DISTINCT role_name, member_id, with_admin FROM d WHERE member_id IS NOT NULL AND role_name NOT IN (SELECT role_name FROM blocked)),
removes AS (SELECT * FROM (SELECT * FROM cs EXCEPT SELECT * FROM ds) WHERE role_name IN (SELECT role_name FROM both_sides) OR NOT with_admin),
adds AS (SELECT * FROM ds EXCEPT SELECT * FROM cs)
SELECT x.role_name, x.member_id,
       (SELECT max(email) FROM c WHERE c.role_name = x.role_name AND c.member_id = x.member_id AND c.with_admin = x.with_admin) AS email,
       x.with_admin, 'remove' AS action, 1 AS phase
FROM removes x
UNION ALL
SELECT x.role_name, x.member_id,
       (SELECT max(email) FROM d WHERE d.role_name = x.role_name AND d.member_id = x.member_id AND d.with_admin = x.with_admin),
       x.with_admin, 'add', 2
FROM adds x
