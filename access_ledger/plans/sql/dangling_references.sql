-- References to profiles, warehouses, databases and roles that are not listed, with referring row counts.
WITH refs AS (
    SELECT 'warehouse_listing' AS source, 'storage_profile' AS ref_kind, storage_profile_id AS ref_id FROM warehouse_listing w
    WHERE storage_profile_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM storage_profiles p WHERE p.profile_id = w.storage_profile_id)
    UNION ALL
    SELECT 'namespace_listing', 'warehouse', warehouse_id FROM namespace_listing n
    WHERE warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse_listing w WHERE w.warehouse_id = n.warehouse_id)
    UNION ALL
    SELECT 'grant_listing', 'database', warehouse_id || '/' || database_id FROM grant_listing g
    WHERE scope = 'database' AND database_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM namespace_listing n WHERE n.warehouse_id = g.warehouse_id AND n.database_id = g.database_id)
    UNION ALL
    SELECT 'grant_listing', 'role', g.role.id FROM grant_listing g
    WHERE g.role.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM role_docs r WHERE r.role_id = g.role.id)
    UNION ALL
    SELECT 'role_docs', 'role', c.id FROM (SELECT unnest(children) AS c FROM role_docs) x
    WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM role_docs r WHERE r.role_id = c.id)
)
SELECT source, ref_kind, ref_id, count(*) AS rows FROM refs GROUP BY ALL
