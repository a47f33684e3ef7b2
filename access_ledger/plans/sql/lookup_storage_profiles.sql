-- Bucket lookups: one row per matching profile; several matches are ambiguous.
WITH r AS (SELECT * FROM catalog_requests WHERE action = 'lookup' AND kind = 'storage_profile'),
p AS (SELECT *, count(*) OVER (PARTITION BY s3_bucket_name) AS n FROM storage_profiles)
SELECT r.request_id, p.profile_id, p.organization_id, p.account_id, p.region, p.role_arn, p.external_id,
       CASE WHEN p.n IS NULL THEN 'not_found' WHEN p.n > 1 THEN 'ambiguous' ELSE 'found' END AS status
FROM r LEFT JOIN p ON r.name = p.s3_bucket_name
