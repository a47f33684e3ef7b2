-- Recorded memberships overwritten from the role name's latest document; drift compares as sets.
WITH rec AS (SELECT DISTINCT * FROM membership_sets WHERE snapshot = 'state'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, pos DESC) AS rn FROM role_docs),
docs AS (
    SELECT name,
           list_sort(list_distinct([m.email FOR m IN members IF coalesce(m.withAdmin, false) AND m.email IS NOT NULL])) AS a,
           list_sort(list_distinct([m.email FOR m IN members IF NOT coalesce(m.withAdmin, false) AND m.email IS NOT NULL])) AS p
    FROM ranked WHERE rn = 1
)
SELECT rec.address, rec.role_name,
       CASE WHEN docs.name IS NULL THEN list_sort(rec.admin_members) ELSE docs.a END AS admin_members,
       CASE WHEN docs.name IS NULL THEN list_sort(rec.members) ELSE docs.p END AS members,
       CASE WHEN docs.name IS NULL THEN 'error'
            WHEN docs.a = list_sort(list_distinct(coalesce(rec.admin_members, []))) AND docs.p = list_sort(list_distinct(coalesce(rec.members, []))) THEN 'unchanged'
            ELSE 'drifted' END AS status
FROM rec LEFT JOIN docs ON rec.role_name = docs.name
