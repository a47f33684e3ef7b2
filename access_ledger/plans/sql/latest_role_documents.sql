-- Per role id: the latest document (latest fetch, then highest pos) with its counts.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY role_id ORDER BY fetched_at DESC, pos DESC) AS rn,
           count(*) OVER (PARTITION BY role_id) AS fetches
    FROM (SELECT DISTINCT * FROM role_docs)
)
SELECT role_id, name, fetched_at, pos,
       len(list_distinct([m.id FOR m IN members IF m.id IS NOT NULL])) AS members,
       len(list_distinct([m.id FOR m IN members IF m.id IS NOT NULL AND coalesce(m.withAdmin, false)])) AS admins,
       len(list_distinct([c.id FOR c IN children IF c.id IS NOT NULL])) AS children,
       fetches
FROM ranked WHERE rn = 1
