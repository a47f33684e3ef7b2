-- Create, delete, replace, unsupported, update, noop or invalid per managed resource, by each kind's rules.
WITH r AS (SELECT DISTINCT snapshot, kind, address, schema_version, attributes FROM resource_snapshots WHERE snapshot IN ('state', 'desired')),
v AS (SELECT *, CASE WHEN json_valid(attributes) THEN json_type(attributes) = 'OBJECT' ELSE false END AS ok FROM r),
t AS (SELECT *, row_number() OVER (PARTITION BY snapshot, kind, address ORDER BY ok ASC, schema_version DESC, attributes DESC) AS rn FROM v),
one AS (SELECT snapshot, kind, address, ok, CASE WHEN ok THEN attributes END AS attributes FROM t WHERE rn = 1),
rules(kind, attribute, rule) AS (VALUES
    ('storage_profile', 'region', 'unsupported'), ('storage_profile', 's3_bucket_name', 'unsupported'), ('storage_profile', 'role_arn', 'unsupported'),
    ('warehouse', 'name', 'unsupported'), ('warehouse', 'storage_profile', 'unsupported'),
    ('database', 'warehouse_id', 'replace'), ('database', 'name', 'replace'),
    ('role', 'name', 'update'), ('role', 'force_destroy', 'update'),
    ('role_relationship', 'parent_role_name', 'replace'), ('role_relationship', 'child_role_name', 'replace'),
    ('service_account', 'name', 'unsupported'), ('service_account', 'role_id', 'unsupported'),
    ('role_mapping', 'role_id', 'unsupported'), ('role_mapping', 'aws_role_arn', 'unsupported')
),
pairs AS (
    SELECT coalesce(s.kind, d.kind) AS kind, coalesce(s.address, d.address) AS address,
           s.address IS NOT NULL AS in_s, d.address IS NOT NULL AS in_d,
           NOT coalesce(s.ok, true) OR NOT coalesce(d.ok, true) AS invalid, s.attributes AS sa, d.attributes AS da
    FROM (SELECT * FROM one WHERE snapshot = 'state') s FULL OUTER JOIN (SELECT * FROM one WHERE snapshot = 'desired') d
      ON s.kind = d.kind AND s.address = d.address
),
diffs AS (
    SELECT p.kind, p.address, rules.attribute, rules.rule
    FROM pairs p JOIN rules ON p.kind = rules.kind
    WHERE p.in_s AND p.in_d AND NOT p.invalid
      AND CASE WHEN rules.attribute = 'force_destroy'
               THEN (CASE WHEN json_type(p.sa, '$.force_destroy') = 'BOOLEAN' THEN json_extract_string(p.sa, '$.force_destroy') END)
                    IS DISTINCT FROM (CASE WHEN json_type(p.da, '$.force_destroy') = 'BOOLEAN' THEN json_extract_string(p.da, '$.force_destroy') END)
               ELSE json_extract_string(p.sa, '$.' || rules.attribute) IS DISTINCT FROM json_extract_string(p.da, '$.' || rules.attribute) END
),
agg AS (
    SELECT kind, address, list_sort(list(attribute)) AS changed,
           bool_or(rule = 'replace') AS rep, bool_or(rule = 'unsupported') AS uns
    FROM diffs GROUP BY kind, address
)
SELECT p.kind, p.address,
       CASE WHEN p.invalid THEN 'invalid' WHEN NOT p.in_s THEN 'create' WHEN NOT p.in_d THEN 'delete'
            WHEN a.rep THEN 'replace' WHEN a.uns THEN 'unsupported' WHEN a.changed IS NOT NULL THEN 'update' ELSE 'noop' END AS action,
       CASE WHEN p.in_s AND p.in_d AND NOT p.invalid THEN coalesce(a.changed, []) ELSE [] END AS changed
FROM pairs p LEFT JOIN agg a ON p.kind = a.kind AND p.address = a.address
