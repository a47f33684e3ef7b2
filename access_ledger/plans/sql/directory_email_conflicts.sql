-- Emails listed under two or more member ids, and the id of the highest-pos listing.
SELECT email, list_sort(list(DISTINCT member_id)) AS member_ids, arg_max(member_id, pos) AS winner
FROM org_members WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT member_id) >= 2
