-- Catalog state after adding staging with base path './scratch': every staged membership joins projects, and
-- each staged repository gets one fresh row (latest staged clone URL, checkout path, no pull state).
WITH staged AS (
    SELECT repository_owner, repository_name, clone_url
    FROM query_results
    QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name
                               ORDER BY query_timestamp DESC, project DESC) = 1
), new_projects AS (
    SELECT project, repository_owner, repository_name FROM projects
    UNION
    SELECT project, repository_owner, repository_name FROM query_results
), new_repositories AS (
    SELECT DISTINCT r.* FROM repositories r
    WHERE NOT EXISTS (SELECT 1 FROM staged s
                      WHERE s.repository_owner = r.repository_owner AND s.repository_name = r.repository_name)
    UNION ALL
    SELECT repository_owner, repository_name, CAST(NULL AS TIMESTAMP), CAST(NULL AS BIGINT), clone_url,
           './scratch' || '/' || repository_owner || '/' || repository_name
    FROM staged
)
SELECT 'projects' AS table_name, project, repository_owner, repository_name, CAST(NULL AS TIMESTAMP) AS last_pulled,
       CAST(NULL AS BIGINT) AS cleaned, CAST(NULL AS VARCHAR) AS clone_url, CAST(NULL AS VARCHAR) AS repository_path
FROM new_projects
UNION ALL
SELECT 'repositories', NULL, repository_owner, repository_name, last_pulled, cleaned, clone_url, repository_path
FROM new_repositories
