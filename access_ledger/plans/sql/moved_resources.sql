-- Recorded and declared addresses of equal content, paired in order.
WITH r AS (SELECT DISTINCT snapshot, kind, address, CASE WHEN json_valid(attributes) THEN attributes::JSON END AS j FROM refactor_snapshots),
c AS (
    SELECT any_value(snapshot) AS snapshot, kind, address, any_value(j) AS j FROM r
    GROUP BY kind, address HAVING count(DISTINCT snapshot) = 1
),
n AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot, kind, content ORDER BY address) AS nth FROM (
        SELECT snapshot, kind, address, [
            CASE WHEN kind != 'role_mapping' THEN j ->> '$.name' END, j ->> '$.warehouse_id', j ->> '$.force_destroy', j ->> '$.role_id', j ->> '$.aws_role_arn',
            j ->> '$.parent_role_name', j ->> '$.child_role_name', j ->> '$.storage_profile', j ->> '$.region', j ->> '$.s3_bucket_name', j ->> '$.role_arn'
        ]::VARCHAR AS content FROM c WHERE json_type(j) = 'OBJECT')
)
SELECT s.kind, s.address AS old_address, d.address AS new_address
FROM n s JOIN n d USING (kind, content, nth) WHERE s.snapshot = 'state' AND d.snapshot = 'desired'
