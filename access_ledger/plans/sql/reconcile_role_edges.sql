-- Recorded edges confirmed by the parent's latest document against declared edges; edges whose
-- recorded parent has no document are left out entirely.
WITH rows AS (
    SELECT DISTINCT snapshot, json_extract_string(attributes, '$.parent_role_name') AS p, json_extract_string(attributes, '$.child_role_name') AS c
    FROM resource_snapshots
    WHERE kind = 'role_relationship' AND snapshot IN ('state', 'desired') AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
      AND json_type(attributes, '$.parent_role_name') = 'VARCHAR' AND json_type(attributes, '$.child_role_name') = 'VARCHAR'
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, pos DESC) AS rn FROM role_docs),
listed AS (SELECT DISTINCT name AS p, unnest(children).name AS c FROM ranked WHERE rn = 1),
parents AS (SELECT DISTINCT name AS p FROM ranked WHERE rn = 1),
recorded AS (SELECT p, c FROM rows WHERE snapshot = 'state'),
errors AS (SELECT p, c FROM recorded WHERE p NOT IN (SELECT p FROM parents)),
cur AS (SELECT * FROM (SELECT p, c FROM recorded INTERSECT SELECT p, c FROM listed) EXCEPT SELECT * FROM errors),
decl AS (SELECT p, c FROM rows WHERE snapshot = 'desired' EXCEPT SELECT * FROM errors)
SELECT p AS parent_role_name, c AS child_role_name, 'remove' AS action, 1 AS phase FROM (SELECT * FROM cur EXCEPT SELECT * FROM decl)
UNION ALL
SELECT p, c, 'add', 2 FROM (SELECT * FROM decl EXCEPT SELECT * FROM cur)
