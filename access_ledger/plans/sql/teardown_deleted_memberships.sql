-- Plain members of memberships recorded but not declared, resolved through the directory.
WITH ms AS (SELECT DISTINCT * FROM membership_sets),
deleted AS (SELECT address FROM ms WHERE snapshot = 'state' EXCEPT SELECT address FROM ms WHERE snapshot = 'desired'),
e AS (SELECT address, role_name, unnest(members) AS email FROM ms WHERE snapshot = 'state' AND address IN (SELECT address FROM deleted)),
rows AS (SELECT address, email, max(role_name) AS role_name FROM e WHERE email IS NOT NULL GROUP BY address, email),
dir AS (SELECT email, arg_max(member_id, pos) AS member_id FROM org_members GROUP BY email)
SELECT rows.address, rows.role_name, rows.email, dir.member_id,
       CASE WHEN dir.member_id IS NULL THEN 'unknown_email' ELSE 'remove' END AS status
FROM rows LEFT JOIN dir ON rows.email = dir.email
