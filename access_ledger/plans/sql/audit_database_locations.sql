-- Databases compared pair by pair, and each with the buckets of its warehouse's storage profiles.
WITH listed AS (FROM namespace_listing UNION ALL BY NAME FROM migrated_namespaces),
places AS (
    SELECT warehouse_id, database_id, rtrim(arg_max(coalesce(properties['location'], '<none>'), (listed_at, pos)), '/') AS location
    FROM listed GROUP BY ALL
),
databases AS (SELECT warehouse_id, database_id, nullif(location, '<none>') AS location FROM places),
buckets AS (
    SELECT w.warehouse_id, 's3://' || p.s3_bucket_name AS bucket
    FROM warehouse_listing w JOIN storage_profiles p ON p.profile_id = w.storage_profile_id
)
SELECT warehouse_id, database_id,
    CASE WHEN location IS NULL THEN 'no_location'
         WHEN warehouse_id NOT IN (SELECT warehouse_id FROM buckets) THEN 'no_bucket' ELSE 'other_bucket' END AS finding,
    NULL::VARCHAR AS other_warehouse_id, NULL::VARCHAR AS other_database_id, location
FROM databases d
WHERE location IS NULL OR NOT EXISTS (
    FROM buckets b WHERE b.warehouse_id = d.warehouse_id AND (d.location = b.bucket OR starts_with(d.location, b.bucket || '/'))
)
UNION ALL
SELECT a.warehouse_id, a.database_id, 'overlap', b.warehouse_id, b.database_id, a.location
FROM databases a JOIN databases b
    ON (a.location = b.location OR starts_with(a.location, b.location || '/'))
    AND (a.warehouse_id, a.database_id) != (b.warehouse_id, b.database_id)
