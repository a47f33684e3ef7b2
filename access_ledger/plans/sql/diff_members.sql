-- Membership diff on resolved ids per tier; roles on both sides with an unknown email are skipped,
-- roles only recorded lose their plain members only.
WITH ms AS (SELECT DISTINCT * FROM membership_sets WHERE snapshot IN ('state', 'desired')),
dir AS (SELECT email, arg_max(member_id, pos) AS member_id FROM org_members GROUP BY email),
e AS (
    SELECT snapshot, role_name, unnest(admin_members) AS email, true AS with_admin FROM ms
    UNION ALL
    SELECT snapshot, role_name, unnest(members), false FROM ms
),
r AS (SELECT e.*, dir.member_id FROM e LEFT JOIN dir ON e.email = dir.email WHERE e.email IS NOT NULL),
in_state AS (SELECT DISTINCT role_name FROM ms WHERE snapshot = 'state'),
in_desired AS (SELECT DISTINCT role_name FROM ms WHERE snapshot = 'desired'),
both_sides AS (SELECT role_name FROM in_state INTERSECT SELECT role_name FROM in_desired),
blocked AS (SELECT DISTINCT role_name FROM r WHERE member_id IS NULL AND role_name IN (SELECT role_name FROM both_sides)),
ok AS (SELECT * FROM r WHERE member_id IS NOT NULL AND role_name NOT IN (SELECT role_name FROM blocked)),
s AS (SELECT role_name, member_id, with_admin FROM ok WHERE snapshot = 'state'),
d AS (SELECT role_name, member_id, with_admin FROM ok WHERE snapshot = 'desired'),
removes AS (
    SELECT * FROM (SELECT * FROM s EXCEPT SELECT * FROM d)
    WHERE role_name IN (SELECT role_name FROM both_sides) OR NOT with_admin
),
adds AS (SELECT * FROM d EXCEPT SELECT * FROM s)
SELECT x.role_name, x.member_id,
       (SELECT max(email) FROM ok WHERE ok.snapshot = 'state' AND ok.role_name = x.role_name AND ok.member_id = x.member_id AND ok.with_admin = x.with_admin) AS email,
       x.with_admin, 'remove' AS action, 1 AS phase
FROM removes x
UNION ALL
SELECT x.role_name, x.member_id,
       (SELECT max(email) FROM ok WHERE ok.snapshot = 'desired' AND ok.role_name = x.role_name AND ok.member_id = x.member_id AND ok.with_admin = x.with_admin),
       x.with_admin, 'add', 2
FROM adds x
