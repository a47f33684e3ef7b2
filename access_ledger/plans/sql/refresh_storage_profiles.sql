-- Recorded storage profiles with every observed field overwritten from the profile listing.
WITH r AS (
    SELECT DISTINCT address, schema_version, attributes FROM resource_snapshots
    WHERE snapshot = 'state' AND kind = 'storage_profile' AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
),
rec AS (
    SELECT address, count(*) OVER (PARTITION BY address) AS n,
           row_number() OVER (PARTITION BY address ORDER BY schema_version DESC, attributes DESC) AS rn,
           json_extract_string(attributes, '$.id') AS id, json_extract_string(attributes, '$.region') AS region,
           json_extract_string(attributes, '$.s3_bucket_name') AS bucket, json_extract_string(attributes, '$.role_arn') AS arn,
           json_extract_string(attributes, '$.external_id') AS ext
    FROM r
),
obs AS (
    SELECT profile_id, count(*) AS m, max(region) AS region, max(s3_bucket_name) AS bucket, max(role_arn) AS arn, max(external_id) AS ext
    FROM (SELECT DISTINCT profile_id, region, s3_bucket_name, role_arn, external_id FROM storage_profiles) GROUP BY profile_id
),
j AS (SELECT rec.*, obs.m, obs.region AS o_region, obs.bucket AS o_bucket, obs.arn AS o_arn, obs.ext AS o_ext,
             rec.n = 1 AND coalesce(obs.m, 0) = 1 AS ok
      FROM rec LEFT JOIN obs ON rec.id = obs.profile_id WHERE rec.rn = 1)
SELECT address, id,
       CASE WHEN ok THEN o_region ELSE region END AS region, CASE WHEN ok THEN o_bucket ELSE bucket END AS s3_bucket_name,
       CASE WHEN ok THEN o_arn ELSE arn END AS role_arn, CASE WHEN ok THEN o_ext ELSE ext END AS external_id,
       CASE WHEN NOT ok THEN 'error'
            WHEN o_region IS DISTINCT FROM region OR o_bucket IS DISTINCT FROM bucket OR o_arn IS DISTINCT FROM arn OR o_ext IS DISTINCT FROM ext THEN 'drifted'
            ELSE 'unchanged' END AS status
FROM j
