-- Roles that reach themselves through child edges, with the shortest cycle length.
WITH RECURSIVE ranked AS (SELECT *, row_number() OVER (PARTITION BY role_id ORDER BY fetched_at DESC, pos DESC) AS rn FROM role_docs),
edges AS (
    SELECT DISTINCT parent, child FROM (SELECT name AS parent, unnest(children).name AS child FROM ranked WHERE rn = 1 AND role_id IS NOT NULL)
    WHERE parent IS NOT NULL AND child IS NOT NULL
),
reach(ancestor, descendant, depth) AS (
    SELECT parent, child, 1 FROM edges
    UNION
    SELECT r.ancestor, e.child, r.depth + 1 FROM reach r JOIN edges e ON r.descendant = e.parent
    WHERE r.depth < (SELECT count(*) FROM (SELECT parent FROM edges UNION SELECT child FROM edges))
)
SELECT ancestor AS role_name, CAST(min(depth) AS INTEGER) AS cycle_length FROM reach WHERE ancestor = descendant GROUP BY ALL
