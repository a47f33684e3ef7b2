-- Components of roles that reach each other, from all pairs joined by a path.
WITH RECURSIVE e AS (SELECT DISTINCT parent_role_name AS a, child_role_name AS b FROM declared_role_edges),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
n AS (SELECT a AS role_name FROM e UNION SELECT b FROM e),
m AS (
    SELECT n.role_name, coalesce(min(r.b), n.role_name) AS lowest, count(r.b) > 0 AS cyclic
    FROM n LEFT JOIN (SELECT r.a, r.b FROM r JOIN r back ON r.a = back.b AND r.b = back.a) r ON n.role_name = r.a GROUP BY n.role_name
)
SELECT role_name, lowest AS component, count(*) OVER (PARTITION BY lowest) AS size, cyclic FROM m
