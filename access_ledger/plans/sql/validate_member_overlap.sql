-- Declared emails present in both the admin and the plain member set of one address.
WITH d AS (SELECT DISTINCT * FROM membership_sets WHERE snapshot = 'desired' AND admin_members IS NOT NULL AND members IS NOT NULL),
a AS (SELECT address, role_name, unnest(admin_members) AS email FROM d),
m AS (SELECT address, unnest(members) AS email FROM d)
SELECT DISTINCT a.address, a.role_name, a.email FROM a JOIN m ON a.address = m.address AND a.email = m.email
