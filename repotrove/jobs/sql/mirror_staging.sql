-- Catalog state that mirrors staging (sync, add with base path './scratch', clean): memberships are exactly the staged
-- ones and each staged repository has one fresh row with its latest staged clone URL.
WITH staged AS (
    SELECT repository_owner, repository_name, clone_url
    FROM query_results
    QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name
                               ORDER BY query_timestamp DESC, project DESC) = 1
)
SELECT DISTINCT 'projects' AS table_name, project, repository_owner, repository_name,
       CAST(NULL AS TIMESTAMP) AS last_pulled, CAST(NULL AS BIGINT) AS cleaned, CAST(NULL AS VARCHAR) AS clone_url,
       CAST(NULL AS VARCHAR) AS repository_path
FROM query_results
UNION ALL
SELECT 'repositories', NULL, repository_owner, repository_name, NULL, NULL, clone_url,
       './scratch' || '/' || repository_owner || '/' || repository_name
FROM staged
