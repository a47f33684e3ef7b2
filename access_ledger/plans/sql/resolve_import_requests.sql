-- Import ids split by each kind's part count, checked, and resolved where the kind names a role or bucket.
WITH r AS (
    SELECT *, CASE kind WHEN 'database' THEN 2 WHEN 'database_grants' THEN 3 WHEN 'role_relationship' THEN 2
                        WHEN 'role' THEN 1 WHEN 'role_membership' THEN 1 WHEN 'warehouse' THEN 1
                        WHEN 'service_account' THEN 1 WHEN 'storage_profile' THEN 1 ELSE 0 END AS n
    FROM catalog_requests WHERE action = 'import'
),
pieces AS (SELECT *, string_split(import_id, '/') AS all_parts FROM r),
p AS (
    SELECT *, CASE WHEN n = 0 THEN [import_id]
                   WHEN len(all_parts) <= n THEN all_parts
                   ELSE list_append(all_parts[1:n - 1], array_to_string(all_parts[n:], '/')) END AS parts
    FROM pieces
),
roles AS (SELECT name, CASE WHEN count(DISTINCT role_id) = 1 THEN min(role_id) END AS id FROM role_docs WHERE role_id IS NOT NULL GROUP BY name),
buckets AS (SELECT s3_bucket_name AS name, CASE WHEN count(DISTINCT profile_id) = 1 THEN min(profile_id) END AS id FROM storage_profiles WHERE profile_id IS NOT NULL GROUP BY 1),
u AS (
    SELECT p.*,
        CASE WHEN kind = 'database_grants' THEN (SELECT id FROM roles WHERE roles.name = p.parts[3])
             WHEN kind = 'storage_profile' THEN (SELECT id FROM buckets WHERE buckets.name = p.parts[1]) END AS resolved,
        len(parts) = n AND NOT list_bool_or([x IS NULL OR x = '' FOR x IN parts]) AS complete,
        kind <> 'database' OR (
            regexp_full_match(parts[1], '(?:[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}|(?i:urn:uuid:)[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})')
            AND regexp_full_match(parts[2], '(?:[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}|(?i:urn:uuid:)[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})')
        ) AS uuid_ok
    FROM p
),
s AS (
    SELECT *, CASE WHEN n = 0 THEN 'not_importable'
                   WHEN import_id IS NULL OR NOT complete OR NOT coalesce(uuid_ok, false) THEN 'malformed'
                   WHEN kind IN ('database_grants', 'storage_profile') AND resolved IS NULL THEN 'not_found'
                   ELSE 'ok' END AS status
    FROM u
)
SELECT request_id, kind, parts, status, CASE WHEN status = 'ok' THEN resolved END AS resolved_id FROM s
