-- Per role and phase of the membership diff: removal ids ascending; additions admins first, then by id.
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
removal_ids AS (SELECT DISTINCT role_name, member_id FROM removes)
SELECT role_name, 1 AS phase, count(*) AS count, to_json(list(member_id ORDER BY member_id))::VARCHAR AS payload
FROM removal_ids GROUP BY role_name
UNION ALL
SELECT role_name, 2, count(*),
       to_json(list(struct_pack(memberId := member_id, withAdmin := with_admin) ORDER BY NOT with_admin, member_id))::VARCHAR
FROM adds GROUP BY role_name
