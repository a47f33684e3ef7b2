-- Every null or disallowed element of declared database grant sets, with its 1-based position.
WITH d AS (SELECT DISTINCT * FROM grant_sets WHERE snapshot = 'desired' AND scope = 'database'),
e AS (
    SELECT address, 'privileges' AS attribute, unnest(range(1, len(privileges) + 1)) AS position, privileges AS arr FROM d
    UNION ALL
    SELECT address, 'privileges_with_grant', unnest(range(1, len(privileges_with_grant) + 1)), privileges_with_grant FROM d
)
SELECT DISTINCT address, attribute, CAST(position AS INTEGER) AS position, arr[position] AS value,
       CASE WHEN arr[position] IS NULL THEN 'null_element' ELSE 'not_allowed' END AS code
FROM e
WHERE arr[position] IS NULL
   OR arr[position] NOT IN ('MODIFY_DATABASE', 'LIST_TABLES', 'CREATE_TABLE', 'FUTURE_SELECT', 'FUTURE_UPDATE', 'FUTURE_DROP_TABLE')
