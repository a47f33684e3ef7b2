-- Recorded role edges labelled by the parent's latest document (direct children only).
WITH r AS (
    SELECT DISTINCT address, attributes FROM resource_snapshots
    WHERE snapshot = 'state' AND kind = 'role_relationship' AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
      AND json_type(attributes, '$.parent_role_name') = 'VARCHAR' AND json_type(attributes, '$.child_role_name') = 'VARCHAR'
),
e AS (
    SELECT address, arg_max(struct_pack(p := json_extract_string(attributes, '$.parent_role_name'), c := json_extract_string(attributes, '$.child_role_name')),
                            struct_pack(p := json_extract_string(attributes, '$.parent_role_name'), c := json_extract_string(attributes, '$.child_role_name'))) AS edge
    FROM r GROUP BY address
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, pos DESC) AS rn FROM role_docs),
listed AS (SELECT DISTINCT name AS parent, unnest(children).name AS child FROM ranked WHERE rn = 1)
SELECT address, edge.p AS parent_role_name, edge.c AS child_role_name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM role_docs d WHERE d.name = edge.p) THEN 'parent_missing'
            WHEN NOT EXISTS (SELECT 1 FROM listed l WHERE l.parent = edge.p AND l.child = edge.c) THEN 'edge_missing'
            ELSE 'ok' END AS status
FROM e
