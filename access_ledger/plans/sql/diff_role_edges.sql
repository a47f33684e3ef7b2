-- Edge diff over relationship rows whose attributes are an object with string parent and child.
WITH rows AS (
    SELECT DISTINCT snapshot, attributes FROM resource_snapshots
    WHERE kind = 'role_relationship' AND snapshot IN ('state', 'desired') AND json_valid(attributes)
      AND json_type(attributes) = 'OBJECT'
      AND json_type(attributes, '$.parent_role_name') = 'VARCHAR' AND json_type(attributes, '$.child_role_name') = 'VARCHAR'
),
e AS (
    SELECT snapshot, json_extract_string(attributes, '$.parent_role_name') AS parent_role_name,
           json_extract_string(attributes, '$.child_role_name') AS child_role_name
    FROM rows
),
s AS (SELECT parent_role_name, child_role_name FROM e WHERE snapshot = 'state'),
d AS (SELECT parent_role_name, child_role_name FROM e WHERE snapshot = 'desired')
SELECT *, 'remove' AS action, 1 AS phase FROM (SELECT * FROM s EXCEPT SELECT * FROM d)
UNION ALL
SELECT *, 'add' AS action, 2 AS phase FROM (SELECT * FROM d EXCEPT SELECT * FROM s)
