-- Declared membership emails resolved through the last-listed-wins directory.
WITH d AS (SELECT DISTINCT * FROM membership_sets WHERE snapshot = 'desired'),
e AS (
    SELECT address, role_name, unnest(admin_members) AS email, true AS with_admin FROM d
    UNION ALL
    SELECT address, role_name, unnest(members), false FROM d
),
rows AS (SELECT address, email, with_admin, max(role_name) AS role_name FROM e WHERE email IS NOT NULL GROUP BY ALL),
dir AS (SELECT email, arg_max(member_id, pos) AS member_id FROM org_members GROUP BY email)
SELECT rows.address, rows.role_name, rows.email, rows.with_admin, dir.member_id,
       CASE WHEN dir.member_id IS NULL THEN 'unknown_email' ELSE 'ok' END AS status
FROM rows LEFT JOIN dir ON rows.email = dir.email
