-- Addresses with two or more distinct rows inside one snapshot, per source table.
WITH g AS (SELECT snapshot, max(scope) AS kind, address, count(*) AS rows FROM (SELECT DISTINCT * FROM grant_sets) GROUP BY snapshot, address),
m AS (SELECT snapshot, 'membership' AS kind, address, count(*) AS rows FROM (SELECT DISTINCT * FROM membership_sets) GROUP BY snapshot, address),
r AS (SELECT snapshot, kind, address, count(*) AS rows FROM (SELECT DISTINCT * FROM resource_snapshots) GROUP BY snapshot, kind, address)
SELECT 'grant_sets' AS source, snapshot, kind, address, rows FROM g WHERE rows >= 2
UNION ALL SELECT 'membership_sets', snapshot, kind, address, rows FROM m WHERE rows >= 2
UNION ALL SELECT 'resource_snapshots', snapshot, kind, address, rows FROM r WHERE rows >= 2
