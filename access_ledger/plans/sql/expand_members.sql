-- One row per distinct (snapshot, address, email, with_admin) of every membership resource.
WITH rows AS (SELECT DISTINCT * FROM membership_sets),
flat AS (
    SELECT snapshot, address, role_name, unnest(admin_members) AS email, true AS with_admin FROM rows
    UNION ALL
    SELECT snapshot, address, role_name, unnest(members), false FROM rows
)
SELECT DISTINCT snapshot, address, role_name, email, with_admin FROM flat WHERE email IS NOT NULL
