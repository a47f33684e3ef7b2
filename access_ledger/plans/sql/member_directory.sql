-- Email to the member id of its highest-pos listing, with the count of distinct ids.
SELECT email, arg_max(member_id, pos) AS member_id, count(DISTINCT member_id) AS ids
FROM org_members WHERE email IS NOT NULL GROUP BY email
