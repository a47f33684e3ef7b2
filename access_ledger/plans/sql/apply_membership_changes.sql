-- Next recorded memberships: resolved recorded rows minus removals (any tier) plus additions.
WITH ms AS (SELECT DISTINCT * FROM membership_sets WHERE snapshot IN ('state', 'desired')),
dir AS (SELECT email, arg_max(member_id, pos) AS member_id FROM org_members GROUP BY email),
e AS (
    SELECT snapshot, role_name, unnest(admin_members) AS email, true AS with_admin FROM ms
    UNION ALL
    SELECT snapshot, role_name, unnest(members), false FROM ms
),
r AS (SELECT e.*, dir.member_id FROM e LEFT JOIN dir ON e.email = dir.email WHERE e.email IS NOT NULL),
both_sides AS (SELECT role_name FROM ms WHERE snapshot = 'state' INTERSECT SELECT role_name FROM ms WHERE snapshot = 'desired'),
blocked AS (SELECT DISTINCT role_name FROM r WHERE member_id IS NULL AND role_name IN (SELECT role_name FROM both_sides)),
ok AS (SELECT * FROM r WHERE member_id IS NOT NULL AND role_name NOT IN (SELECT role_name FROM blocked)),
s AS (SELECT role_name, member_id, with_admin FROM ok WHERE snapshot = 'state'),
d AS (SELECT role_name, member_id, with_admin FROM ok WHERE snapshot = 'desired'),
removes AS (SELECT * FROM (SELECT * FROM s EXCEPT SELECT * FROM d) WHERE role_name IN (SELECT role_name FROM both_sides) OR NOT with_admin),
adds AS (SELECT * FROM d EXCEPT SELECT * FROM s),
recorded AS (SELECT role_name, member_id, with_admin, email, 0 AS added FROM r WHERE snapshot = 'state' AND member_id IS NOT NULL),
kept AS (
    SELECT * FROM recorded x WHERE NOT EXISTS (SELECT 1 FROM removes y WHERE y.role_name = x.role_name AND y.member_id = x.member_id)
),
added AS (
    SELECT a.role_name, a.member_id, a.with_admin, ok.email, 1 AS added
    FROM adds a JOIN ok ON ok.snapshot = 'desired' AND ok.role_name = a.role_name AND ok.member_id = a.member_id AND ok.with_admin = a.with_admin
)
SELECT role_name, member_id, with_admin, arg_max(email, (added, email)) AS email
FROM (SELECT * FROM kept UNION ALL SELECT * FROM added) GROUP BY role_name, member_id, with_admin
